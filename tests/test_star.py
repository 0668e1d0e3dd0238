"""The star-schema tables against their SQL definitions, on clean and odd data."""

from __future__ import annotations

import pytest

from playmart.plans import star
from tests.conftest import duck_for
from tests.frames import assert_same_rows

CASES = [
    (star.staged_plays, star.STAGED_PLAYS_SQL),
    (star.dim_songs, star.SONGS_SQL),
    (star.dim_artists, star.ARTISTS_SQL),
    (star.dim_users, star.USERS_SQL),
    (star.dim_time, star.TIME_SQL),
    (star.fact_songplays, star.SONGPLAYS_SQL),
    (star.fact_songplays_paired, star.SONGPLAYS_PAIRED_SQL),
    (star.songplay_dense_ids, star.SONGPLAY_IDS_SQL),
    (star.artists_one_per_id, star.ARTISTS_ONE_PER_ID_SQL),
    (star.plays_by_month_level, star.MONTH_LEVEL_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    tables_dir = request.getfixturevalue(which)
    expected = duck_for(tables_dir).execute(sql).df()
    assert_same_rows(run(spark, tables_dir), expected)
