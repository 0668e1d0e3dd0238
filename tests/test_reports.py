"""Listening reports against their SQL definitions, on clean and odd data."""

from __future__ import annotations

import pytest

from playmart.plans import reports as R
from tests.conftest import duck_for
from tests.frames import assert_same_rows

CASES = [
    (R.top_songs_by_plays, R.TOP_SONGS_SQL),
    (R.top_artists_by_plays, R.TOP_ARTISTS_SQL),
    (R.top_songs_per_month, R.TOP_SONGS_PER_MONTH_SQL),
    (R.unlisted_songs_top, R.UNLISTED_SQL),
    (R.plays_by_hour_of_day, R.HOUR_OF_DAY_SQL),
    (R.plays_by_weekday, R.WEEKDAY_SQL),
    (R.plays_by_location, R.LOCATION_SQL),
    (R.plays_by_user_agent, R.USER_AGENT_SQL),
    (R.daily_active_listeners, R.DAILY_LISTENERS_SQL),
    (R.level_mix_by_day, R.LEVEL_MIX_SQL),
    (R.catalog_match_rate_by_day, R.MATCH_RATE_SQL),
    (R.listening_seconds_by_hour, R.SECONDS_BY_HOUR_SQL),
    (R.error_rate_by_day, R.ERROR_RATE_SQL),
    (R.session_summary, R.SESSION_SUMMARY_SQL),
    (R.user_listening_summary, R.USER_SUMMARY_SQL),
    (R.new_listeners_by_day, R.NEW_LISTENERS_SQL),
    (R.weekly_retention_cohorts, R.RETENTION_SQL),
    (R.cancelled_users, R.CANCELLED_SQL),
    (R.upgrade_funnel, R.FUNNEL_SQL),
    (R.back_to_back_repeats, R.REPEATS_SQL),
    (R.user_level_changes, R.LEVEL_CHANGES_SQL),
    (R.songs_played_together, R.TOGETHER_SQL),
    (R.inactivity_sessions, R.INACTIVITY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    tables_dir = request.getfixturevalue(which)
    expected = duck_for(tables_dir).execute(sql).df()
    assert_same_rows(run(spark, tables_dir), expected)


def test_repeats_shuffle_no_unused_columns(spark, sf_small):
    plan = R.back_to_back_repeats(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) <= 4, plan
