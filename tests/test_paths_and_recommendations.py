"""Page sequences and recommendations against plain versions, on clean and odd data."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.operators.ids import ranked
from playmart.plans import paths, recommend
from playmart.plans.star import plays
from playmart.schemas import LOG_SCHEMA
from playmart.sources import tables


def log_of(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in LOG_SCHEMA) for r in rows], LOG_SCHEMA)


def grown(sequences: list[list[str]], needed: float) -> dict[tuple, int]:
    """Every frequent sequence, grown page by page from the places where it first ends."""
    found = {}
    waiting = [((), [(s, 0) for s in sequences])]
    while waiting:
        pages, rests = waiting.pop()
        for page in {p for s, at in rests for p in s[at:]}:
            after = [(s, s.index(page, at) + 1) for s, at in rests if page in s[at:]]
            if len(after) >= needed:
                found[*pages, page] = len(after)
                waiting.append(((*pages, page), after))
    return found


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_frequent_paths_equal_plain_growth(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    sessions = defaultdict(set)
    for r in tables.listen_events(spark, tables_dir).select("userId", "sessionId", "ts", "itemInSession", "page").collect():
        if r.userId and None not in tuple(r):
            sessions[r.userId, r.sessionId].add((r.ts, r.itemInSession, r.page))
    walked = []
    for events in sessions.values():
        pages = [e[2] for e in sorted(events)]
        walked.append([p for i, p in enumerate(pages) if not i or pages[i - 1] != p])
    got = {tuple(r.pages): (r.sessions, r.share) for r in paths.frequent_page_paths(spark, tables_dir).collect()}
    assert got == {k: (n, n / len(walked)) for k, n in grown(walked, len(walked) / 10).items()}


def test_a_path_at_exactly_the_share_counts(spark):
    """Made-up sessions: 7 of 70 visit Help twice; 70 * 0.1 is a little over 7 as a float."""
    rows = [{"userId": "u", "sessionId": s, "ts": t, "itemInSession": t, "page": p} for s in range(70) for t, p in enumerate(["Home", "Home", "Help", "Home", "Help"] if s < 7 else ["Home"])]
    rows += [{"userId": "", "sessionId": 1, "ts": 1, "itemInSession": 1, "page": "Login"}, {"userId": "v", "sessionId": 1, "itemInSession": 1, "page": "Login"}]
    got = {tuple(r.pages): r.sessions for r in paths.frequent_sequences(paths.session_paths(log_of(spark, rows)), 0.1).collect()}
    assert got.pop(("Home",)) == 70
    assert got[("Home", "Help", "Home", "Help")] == 7 and set(got.values()) == {7} and len(got) == 10
    assert paths.frequent_sequences(paths.session_paths(log_of(spark, [])), 0.1).count() == 0


def test_ranks_are_dense_in_each_group(spark):
    rows = [(n % 3, n * 7 % 50) for n in range(200)]
    got = sorted(tuple(r) for r in ranked(spark.createDataFrame(rows, "g int, v int").repartition(7), ["g"], [F.desc("v")], "place").select("g", "place", "v").collect())
    assert got == sorted((g, i, v) for g in range(3) for i, v in enumerate(sorted((v for k, v in rows if k == g), reverse=True)))


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_recommendations_are_new_and_find_later_plays(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    known = plays(tables.listen_events(spark, tables_dir)).where("userId != '' AND song IS NOT NULL AND artist IS NOT NULL")
    heard, later, listeners = defaultdict(set), defaultdict(set), Counter()
    for user, song, artist, early in known.select("userId", "song", "artist", F.col("start_time") < F.lit(recommend.LEARN_BEFORE)).distinct().collect():
        (heard if early else later)[user].add((song, artist))
    for songs in heard.values():
        listeners.update(songs)
    popular = [s for s, _ in listeners.most_common()]
    got = defaultdict(list)
    for r in recommend.song_recommendations(spark, tables_dir).orderBy("userId", "rank").collect():
        got[r.userId].append(r)
    assert got.keys() == heard.keys()
    hits = by_popularity = 0
    for user, rows in got.items():
        songs = {(r.song, r.artist) for r in rows}
        assert [r.rank for r in rows] == list(range(1, min(10, len(listeners) - len(heard[user])) + 1))
        assert len(songs) == len(rows) and not songs & heard[user] and songs <= listeners.keys()
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        hits += len(songs & later[user])
        by_popularity += len(set([s for s in popular if s not in heard[user]][:10]) & later[user])
    assert 2 * hits >= by_popularity


def test_recommendations_follow_taste(spark):
    """Made-up listeners of two kinds; each is offered what others of the kind play."""
    rows = [{"userId": f"{kind}{u}", "page": "NextSong", "ts": 5, "song": f"{kind} {s}", "artist": kind} for kind in ("rock", "jazz") for u in range(12) for s in range(14) if (u + s) % 12]
    got = recommend.recommended_songs(plays(log_of(spark, rows)), n=1).collect()
    assert len(got) == 24 and all(r.userId.startswith(r.artist) for r in got)


def test_few_new_songs_and_no_plays(spark):
    """Made-up plays: one listener knows both songs, another one of them."""
    play = lambda user, song: {"userId": user, "page": "NextSong", "ts": 5, "song": song, "artist": "x"}
    some = plays(log_of(spark, [play("a", "1"), play("a", "2"), play("b", "1"), play("b", None), play("", "3")]))
    assert [(r.userId, r["rank"], r.song) for r in recommend.recommended_songs(some).collect()] == [("b", 1, "2")]
    assert recommend.recommended_songs(plays(log_of(spark, []))).count() == 0
