"""Single steps whose effect a row count doesn't show: bounds, order, layout and what is left in memory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart import session
from playmart.plans import primitives as P
from playmart.plans import star
from playmart.plans.lake import refresh_from_json
from playmart.sources import json_files, tables
from tests.conftest import duck_for

SONG_OF_PLAY = f"""
SELECT p.ts, p.userId, p.song, min(s.song_id) AS song_id FROM ({star.STAGED_PLAYS_SQL}) p JOIN ({star.SONGS_SQL}) s ON p.song = s.title
GROUP BY p.ts, p.userId, p.sessionId, p.song, p.artist
"""


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_joins_keep_to_the_number_of_plays(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duck_for(tables_dir)
    in_titles, in_both = con.execute(f"""
        SELECT count(*) FILTER (WHERE song IN (SELECT title FROM song_records)),
               count(*) FILTER (WHERE song IN (SELECT title FROM ({star.SONGS_SQL})) AND artist IN (SELECT artist_name FROM song_records))
        FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL""").fetchone()
    joined = P.join_inner(spark, tables_dir)
    assert joined.count() <= in_titles
    assert P.join_star_lookup(spark, tables_dir).count() == in_both
    want = {(r.ts, r.userId, r.song, r.song_id) for r in con.execute(SONG_OF_PLAY).df().itertuples()}
    assert {tuple(r) for r in joined.select("ts", "userId", "song", "song_id").collect()} == want


def test_surrogate_keys_are_unique_per_grain(spark, sf_small):
    rows = P.surrogate_key(spark, sf_small).collect()
    grains = {tuple(r) for r in star.fact_songplays(spark, sf_small).select("start_time", "user_id", "session_id").collect()}
    assert len({r.songplay_id for r in rows}) == len(rows) == len(grains)
    assert {r[:3] for r in map(tuple, rows)} == grains


def test_shared_plays_are_counted_and_released(spark, sf_small):
    counts = {r.table_name: r.n_rows for r in P.cache_staging(spark, sf_small).collect()}
    assert counts == {"users": star.dim_users(spark, sf_small).count(), "time": star.dim_time(spark, sf_small).count()}
    staged = star.stage_plays(tables.listen_events(spark, sf_small))
    assert not staged.storageLevel.useMemory and not staged.storageLevel.useDisk


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_sorts_give_rows_in_order(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    first = lambda v: (v is not None, v or "")
    rows = [tuple(r) for r in P.sort_asc(spark, tables_dir).collect()]
    assert rows == sorted(rows, key=lambda r: (first(r[0]), first(r[1]))) and len(rows) > 1
    rows = [(r.names, r.artist_id) for r in P.sort_desc(spark, tables_dir).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1]))


def test_capped_write_has_rows_of_the_whole_table(spark, sf_small):
    whole = {tuple(r) for r in star.dim_time(spark, sf_small).collect()}
    few = [tuple(r) for r in P.sink_capped(spark, sf_small).collect()]
    assert len(few) == 5 == len(set(few)) and set(few) <= whole
    assert P.sink_capped(spark, sf_small, cap=0).count() == len(whole)


def test_months_lie_together_before_a_write(spark, sf_small):
    laid_out = P.repartition_by_columns(spark, sf_small).withColumn("task", F.spark_partition_id())
    tasks = laid_out.groupBy("year", "month").agg(F.count_distinct("task").alias("n")).collect()
    assert len(tasks) > 1 and all(r.n == 1 for r in tasks)


def test_lake_from_json_text_has_hand_made_counts(spark, tmp_path, scratch_dir):
    """Song files and log lines made up for this test, some of them damaged."""
    session.prepare(spark)
    song = '{{"song_id": "S{0}", "artist_id": "A{0}", "artist_name": "Ann", "title": "Song {0}", "year": 2000, "duration": 9.5}}'
    play = '{{"page": "NextSong", "ts": {0}, "userId": "{1}", "sessionId": 1, "level": "free", "song": "Song 1", "artist": "Ann"}}'
    files = {
        "songs/A/B/C/1.json": [song.format(1)], "songs/A/B/D/2.json": ["\t" + song.format(2)], "songs/A/B/D/3.json": ['{"song_id": "S3'], "songs/A/B/D/4.json": [" "],
        "log/2018/11/a.json": [play.format(5, 7), play.format(5, 7), "\t" + play.format(6, 8), play.format('"7"', 9)],
    }
    for name, lines in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    assert json_files.song_records(spark, str(tmp_path / "songs")).count() == 4
    # Both damaged song files are records of NULLs, which share one row.
    want = {"songs": 3, "artists": 3, "users": 2, "time": 2, "songplays": 2}
    for _ in range(2):
        report = refresh_from_json(spark, str(tmp_path / "songs"), str(tmp_path / "log"), scratch_dir)
        assert {r.table_name: r.n_rows for r in report.collect()} == want
