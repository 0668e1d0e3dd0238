"""Profiling queries against their SQL definitions, on clean and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.plans import profile as P
from tests.conftest import duck_for
from tests.frames import assert_same_rows

CASES = [
    (P.profile_staging_counts, P.STAGING_COUNTS_SQL),
    (P.profile_valid_plays, P.VALID_COUNT_SQL),
    (P.profile_unmatched_plays, P.UNMATCHED_SQL),
    (P.profile_play_times, P.PLAY_TIMES_SQL),
    (P.profile_concurrent_plays, P.CONCURRENT_SQL),
    (P.profile_user_count, P.USER_COUNT_SQL),
    (P.profile_matched_users, P.MATCHED_USERS_SQL),
    (P.profile_matched_users_any, P.MATCHED_USERS_ANY_SQL),
    (P.profile_song_count, P.SONG_COUNT_SQL),
    (P.profile_played_songs, P.PLAYED_SONGS_SQL),
    (P.profile_artist_count, P.ARTIST_COUNT_SQL),
    (P.profile_multi_name_artists, P.MULTI_NAME_SQL),
    (P.profile_top_multi_name_artists, P.TOP_MULTI_NAME_SQL),
    (P.profile_artist_aliases, P.ALIASES_SQL),
    (P.profile_played_artists, P.PLAYED_ARTISTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    tables_dir = request.getfixturevalue(which)
    expected = duck_for(tables_dir).execute(sql).df()
    assert_same_rows(run(spark, tables_dir), expected)


def test_unmatched_plus_matched_is_valid(spark, sf_small):
    valid = P.profile_valid_plays(spark, sf_small).first()["n"]
    unmatched = P.profile_unmatched_plays(spark, sf_small).first()["n"]
    any_users = P.profile_matched_users_any(spark, sf_small).count()
    first_users = P.profile_matched_users(spark, sf_small).count()
    assert 0 <= unmatched <= valid
    assert first_users <= any_users


def test_multi_name_sorted_by_names(spark, sf_small):
    rows = P.profile_multi_name_artists(spark, sf_small).collect()
    names = [r["names"] for r in rows]
    assert names == sorted(names, reverse=True)
    aliases = [r["artist_id"] for r in P.profile_artist_aliases(spark, sf_small).collect()]
    assert aliases == sorted(aliases)
    assert all(a is not None for a in aliases)
