"""Histories, close spellings and audience figures against SQL or a plain version, on clean and odd data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from playmart.operators.asof import latest_before
from playmart.operators.spelling import close_texts
from playmart.plans import audience, matching
from playmart.schemas import CATALOG_SCHEMA, LOG_SCHEMA
from playmart.sources import tables
from tests.conftest import duck_for


def test_period_estimates_are_close(spark, sf_small):
    want = {(r.date.date(), r.days): r.listeners for r in duck_for(sf_small).execute(audience.PERIODS_SQL).df().itertuples()}
    got = {(r.date, r.days): r.listeners for r in audience.listeners_by_period(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_texts_miss_no_pair(spark):
    rng = random.Random(9)
    letters = ["a", "b", "é", "漢", "𝄞", " "]
    some = {"".join(rng.choices(letters[: rng.randint(1, 6)], k=rng.randint(1, 9))) for _ in range(250)}
    others = {"".join(rng.choices(letters[: rng.randint(1, 6)], k=rng.randint(1, 9))) for _ in range(250)}
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    got = {tuple(r) for r in close_texts(frame(some), frame(others)).collect()}
    assert got == {(a, b, edits(a, b)) for a in some for b in others if edits(a, b) <= 2}


def test_misspelt_songs_find_their_title(spark):
    """Made-up songs and titles."""
    play = lambda song: {"page": "NextSong", "ts": 5, "song": song}
    log = [play(s) for s in ("River Stonee", " river stonee\t", "Blue", "blu", "x", "", None, "Nothing Alike")]
    songs = [{"title": t} for t in ("RIVER STONE", "River Stones", "Blue ", "Y", "ab", None, "")]
    row = lambda values, schema: tuple(values.get(f.name) for f in schema)
    frame = lambda rows, schema: spark.createDataFrame([row(r, schema) for r in rows], schema)
    got = matching.misspelt_songs(frame(log, LOG_SCHEMA), frame(songs, CATALOG_SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == [("blu", "blue", 1, 1), ("river stonee", "river stone", 1, 2), ("x", "y", 1, 1)]
    assert matching.misspelt_songs(frame([], LOG_SCHEMA), frame(songs, CATALOG_SCHEMA)).count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_misspelt_songs_of_the_log(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    form = lambda t: t.strip().lower()
    played = [form(r.song) for r in tables.listen_events(spark, tables_dir).where("page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL").select("song").collect()]
    titles = {form(r.title) for r in tables.catalog(spark, tables_dir).where("title IS NOT NULL").select("title").collect()} - {""}
    got = {r.song: (r.distance, r.title, r.plays) for r in matching.misspelt_song_matches(spark, tables_dir).collect()}
    rng = random.Random(1)
    for song in {*got, *rng.sample(sorted(set(played) - titles - {""}), 20)}:
        near = min(((edits(song, t), t) for t in titles if abs(len(t) - len(song)) <= 2), default=(9, ""))
        assert got.get(song) == (None if near[0] > 2 else (*near, played.count(song)))


def test_as_of_join_equals_a_search(spark):
    rng = random.Random(2)
    marks = sorted({(rng.choice("ab"), rng.randrange(60)) for _ in range(12)})
    events = [(rng.choice("abc"), rng.randrange(60), n) for n in range(80)]
    got = latest_before(
        spark.createDataFrame(events, "who string, t long, n int"),
        spark.createDataFrame(marks, "who string, t long").withColumn("since", F.col("t")), "who", "t", ["since"], bucket_ms=7,
    )
    want = {(k, t, n, max((m for who, m in marks if who == k and m <= t), default=None)) for k, t, n in events}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(events)
