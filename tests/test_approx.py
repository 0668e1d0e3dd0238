"""Approximate figures checked against exact SQL within their error bounds."""

from __future__ import annotations

import math

from playmart.plans import approx as A
from playmart.plans import profile as P
from playmart.plans import reports as R
from tests.conftest import duck_for


def test_daily_listeners_within_five_percent(spark, sf_mid):
    exact = {r[0]: (r[1], r[2]) for r in duck_for(sf_mid).execute(R.DAILY_LISTENERS_SQL).fetchall()}
    got = {r["date"]: (r["listeners"], r["plays"]) for r in A.approx_daily_listeners(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    for day, (listeners, plays) in exact.items():
        assert got[day][1] == plays
        assert abs(got[day][0] - listeners) <= 0.05 * listeners


def test_profile_counts_within_five_percent(spark, sf_mid):
    con = duck_for(sf_mid)
    exact = {
        "play_times": con.execute(P.PLAY_TIMES_SQL).fetchall()[0][0],
        "user_identities": con.execute(P.USER_COUNT_SQL).fetchall()[0][0],
        "songs": con.execute(P.SONG_COUNT_SQL).fetchall()[0][0],
        "artist_pairs": con.execute(P.ARTIST_COUNT_SQL).fetchall()[0][0],
    }
    got = {r["metric"]: r["n"] for r in A.approx_profile_counts(spark, sf_mid).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, k


def test_heavy_songs_bounds(spark, odd_dir):
    con = duck_for(odd_dir)
    counts = con.execute(
        f"SELECT song, artist, count(*) FROM ({R.PLAYS_SQL}) GROUP BY ALL"
    ).fetchall()
    n = sum(c for _, _, c in counts)
    got = {(r["song"], r["artist"]): r["plays"] for r in A.approx_heavy_songs(spark, odd_dir).collect()}
    exact = {(s, a): c for s, a, c in counts}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
    for key, c in got.items():
        assert exact[key] >= 0.005 * n and abs(c - exact[key]) <= 0.001 * n


def test_session_quantiles_rank_within_one_percent(spark, odd_dir):
    values = sorted(v for (v,) in duck_for(odd_dir).execute(
        "SELECT count(*) FILTER (WHERE page = 'NextSong') FROM listen_events WHERE ts IS NOT NULL GROUP BY userId, sessionId"
    ).fetchall())
    size = len(values)
    for row in A.approx_session_length_quantiles(spark, odd_dir).collect():
        lo = sum(v < row["value"] for v in values)
        hi = sum(v <= row["value"] for v in values)
        target = row["q"] * size
        assert lo - 0.01 * size <= target <= hi + 0.01 * size


def test_sample_size_per_month(spark, sf_mid):
    f = 0.1
    months = {(y, m): c for y, m, c in duck_for(sf_mid).execute(
        f"SELECT year(start_time), month(start_time), count(*) FROM ({R.PLAYS_SQL}) GROUP BY 1, 2").fetchall()}
    sample = A.sampled_plays_by_month(spark, sf_mid, fraction=f)
    got = {(r[0], r[1]): r[2] for r in sample.groupBy(
        sample.start_time.substr(1, 4).cast("int"), sample.start_time.substr(6, 2).cast("int")).count().collect()}
    for key, m in months.items():
        bound = 4 * math.sqrt(f * (1 - f) * m) + 1
        assert abs(got.get(key, 0) - f * m) <= bound
