"""Streaming jobs on a few made-up delivery days, against the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart import session
from playmart.plans import star
from playmart.plans.reports import sessions_by_gap
from playmart.schemas import CATALOG_SCHEMA, LOG_SCHEMA, SONGPLAYS
from playmart.sources import lake
from playmart.streaming import log_stream as S

DAY = 86_400_000
T0 = 1_541_030_400_000  # 2018-11-01 00:00 UTC


def _line(day, offset_ms, user, session_id, item, song, artist, level="free", page="NextSong", file_day=None):
    # Made-up log line; file_day differs from day for late or re-delivered lines.
    file_day = day if file_day is None else file_day
    return {
        "artist": artist, "auth": "Logged In", "firstName": f"F{user}", "gender": "F",
        "itemInSession": item, "lastName": "L", "length": 200.0, "level": level,
        "location": "Town, XX", "method": "PUT", "page": page, "registration": 1, "sessionId": session_id,
        "song": song, "status": 200, "ts": T0 + day * DAY + offset_ms, "userAgent": "agent",
        "userId": str(user), "source_file": f"log_data/2018/11/2018-11-{file_day + 1:02d}-events-00000.json",
    }


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [
        _line(0, 1000, 1, 10, 0, "Intro", "Ann"),
        _line(0, 2000, 1, 10, 1, "Intro", "Ann"),
        _line(0, 2000, 1, 10, 1, "Intro", "Ann"),                 # exact repeat
        _line(0, 3000, 2, 20, 0, "Outro", "Bo", level="paid"),
        _line(0, 3000, 2, 20, 0, "Outro", "Bo", level="paid", file_day=1),  # re-delivered next day
        _line(1, 5000, 1, 11, 0, "Unlisted", "Nobody"),
        _line(1, 6000, 2, 21, 0, "Intro", "Ann", page="Home"),
        _line(0, 9000, 3, 30, 0, "Outro", "Bo", file_day=2),       # two days late
        _line(2, 7000, 1, 12, 0, "Outro", "Bo", level="paid"),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    catalog = spark.createDataFrame(
        [("S1", "A1", "Ann", None, None, None, 100.0, 1, "Intro", 2000),
         ("S2", "A2", "Bo", None, None, None, 120.0, 1, "Outro", 0)], CATALOG_SCHEMA)
    session.prepare(spark)
    root = session.fresh_dir(spark, "deliveries")
    for day in range(3):
        name = f"2018-11-{day + 1:02d}"
        log.where(F.col("source_file").contains(name)).coalesce(1).write.parquet(f"{root}/{name}")
    return log, catalog, root


def test_ingest_equals_batch_fact_and_survives_restart(spark, deliveries):
    log, catalog, folder = deliveries
    songs, artists = star.build_songs(catalog), star.build_artists(catalog)
    root = session.fresh_dir(spark, "stream")
    first = S.ingest_songplays(S.log_stream(spark, folder, files_per_trigger=1), songs, artists,
                               f"{root}/lake", f"{root}/checkpoint")
    first.awaitTermination()
    # A restart from the same checkpoint takes no file twice.
    again = S.ingest_songplays(S.log_stream(spark, folder, files_per_trigger=1), songs, artists,
                               f"{root}/lake", f"{root}/checkpoint")
    again.awaitTermination()
    got = lake.read_table(spark, f"{root}/lake", SONGPLAYS)
    want = star.build_songplays(star.plays(log), songs, artists)
    grain = list(SONGPLAYS.grain)
    assert sorted(map(tuple, got.select(*grain).collect())) == sorted(map(tuple, want.select(*grain).collect()))
    assert got.select("songplay_id").distinct().count() == got.count()


def test_hourly_and_daily_equal_batch(spark, deliveries):
    log, _, folder = deliveries
    root = session.fresh_dir(spark, "stream")
    S.plays_per_hour(S.log_stream(spark, folder, 1), f"{root}/h", f"{root}/hc").awaitTermination()
    S.daily_user_plays(S.log_stream(spark, folder, 1), f"{root}/d", f"{root}/dc").awaitTermination()
    plays = star.plays(log)
    hourly = plays.groupBy(F.date_trunc("hour", "start_time").alias("w")).count().collect()
    assert sorted(map(tuple, S.hourly_plays(spark, f"{root}/h").collect())) == sorted(map(tuple, hourly))
    daily = {r["date"]: (r["listeners"], r["plays"]) for r in S.daily_listeners_so_far(spark, f"{root}/d").collect()}
    assert sum(p for _, p in daily.values()) == plays.count()


def test_dedup_keeps_each_event_once_from_first_file(spark, deliveries):
    log, _, folder = deliveries
    root = session.fresh_dir(spark, "stream")
    S.dedup_events(S.log_stream(spark, folder, 1), f"{root}/o", f"{root}/c").awaitTermination()
    kept = S.kept_events(spark, f"{root}/o")
    events = [c for c in LOG_SCHEMA.fieldNames() if c != "source_file"]
    assert kept.count() == log.select(*events).distinct().count()
    redelivered = kept.where((F.col("userId") == "2") & (F.col("page") == "NextSong")).collect()
    assert len(redelivered) == 1
    assert redelivered[0]["source_file"].endswith("2018-11-01-events-00000.json")


def test_users_latest_level_and_sessions(spark, deliveries):
    log, _, folder = deliveries
    root = session.fresh_dir(spark, "stream")
    S.users_latest(S.log_stream(spark, folder, 1), f"{root}/u", f"{root}/uc").awaitTermination()
    users = {r["user_id"]: r["level"] for r in S.current_users(spark, f"{root}/u").collect()}
    assert users == {"1": "paid", "2": "paid", "3": "free"}
    S.activity_instants(S.log_stream(spark, folder, 1), f"{root}/s", f"{root}/sc").awaitTermination()
    sessions = S.sessions_so_far(spark, f"{root}/s")
    assert sessions.groupBy().sum("events").first()[0] == log.count()
    assert sessions.where("userId = '1'").count() == 3


def test_sessions_close_when_the_watermark_passes(spark):
    half_hour = 30 * 60 * 1000
    # Made-up lines, one list for each delivery day.
    days = [
        [_line(0, 0, 1, 1, 0, "Intro", "Ann"), _line(0, half_hour, 1, 1, 1, None, None, page="Home"),
         _line(0, 2 * half_hour + 1, 1, 1, 2, "Intro", "Ann"), _line(0, 0, "", 1, 0, None, None, page="Home")],
        [_line(0, half_hour, 1, 1, 1, None, None, page="Home", file_day=1), _line(1, 0, 2, 2, 0, "Outro", "Bo")],
        [_line(5, half_hour, 2, 3, 0, "Outro", "Bo")],
    ]
    session.prepare(spark)
    root = session.fresh_dir(spark, "deliveries")
    for number, rows in enumerate(days):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/{number}")
    out = session.fresh_dir(spark, "stream")
    S.closed_sessions(S.log_stream(spark, root, files_per_trigger=1), f"{out}/out", f"{out}/checkpoint").awaitTermination()
    log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(root)
    batch = sessions_by_gap(log.where("ts IS NOT NULL AND userId <> ''"))
    rows = S.sessions_with_state(batch, f"{out}/out").select(
        "userId", (F.unix_millis("session_start") - T0).alias("start"), (F.unix_millis("session_end") - T0).alias("end"), "events", "plays", "emitted")
    assert sorted(map(tuple, rows.collect())) == [
        ("1", 0, half_hour, 3, 1, True),
        ("1", 2 * half_hour + 1, 2 * half_hour + 1, 1, 1, True),
        ("2", DAY, DAY, 1, 1, False),  # the watermark is at its end plus the gap, not later
        ("2", 5 * DAY + half_hour, 5 * DAY + half_hour, 1, 1, False),
    ]
    assert spark.read.parquet(f"{out}/out").count() == 2


def test_users_table_is_whole_after_every_batch(spark, deliveries):
    _, _, folder = deliveries
    root = session.fresh_dir(spark, "stream")
    S.users_latest(S.log_stream(spark, folder, 1), f"{root}/u", f"{root}/c").awaitTermination()
    sizes = {spark.read.parquet(f"{root}/u/users_{n}").agg(F.max("version"), F.count("userId")).first() for n in (0, 1)}
    assert {n for _, n in sizes} <= {2, 3} and S.current_users(spark, f"{root}/u").count() == 3


def test_least_file_name_wins_across_batches(spark):
    """Made-up copies of one event in three batches."""
    session.prepare(spark)
    root, out = session.fresh_dir(spark, "deliveries"), session.fresh_dir(spark, "stream")
    files = ["2018-11-01-events-00002", "2018-11-01-events-00001", "2018-11-02-events-00000"]
    for number, name in enumerate(files):
        line = _line(0, 1, 1, 1, 0, "Intro", "Ann") | {"source_file": name}
        spark.createDataFrame([line, line], LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/{number}")
    S.dedup_events(S.log_stream(spark, root, files_per_trigger=1), f"{out}/o", f"{out}/c").awaitTermination()
    assert [r.source_file for r in S.kept_events(spark, f"{out}/o").collect()] == [files[1]]


def test_upgrade_views_are_followed_for_a_day(spark):
    """Made-up views and submissions; the last day's line only moves the watermark."""
    look = lambda day, at, user, page: _line(day, at, user, 1, 0, None, None, page=page)
    days = [
        [look(0, 0, 1, "Upgrade"), look(0, 0, 1, "Upgrade"), look(0, 5, 2, "Upgrade"), look(0, 0, 3, "Upgrade"), look(0, 9, "", "Upgrade")],
        [look(1, 0, 1, "Submit Upgrade"), look(0, 7, 1, "Submit Upgrade"), look(1, 6, 2, "Submit Upgrade"), look(2, 0, 4, "Upgrade")],
        [look(6, 0, 5, "Home")],
    ]
    session.prepare(spark)
    root, out = session.fresh_dir(spark, "deliveries"), session.fresh_dir(spark, "stream")
    for number, rows in enumerate(days):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/{number}")
    S.upgrade_outcomes(S.log_stream(spark, root, files_per_trigger=1), f"{out}/o", f"{out}/c").awaitTermination()
    log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(root)
    got = S.views_with_outcome(S.upgrade_views(log), f"{out}/o").select("userId", F.unix_millis("submitted_at") - T0, "outcome").collect()
    assert sorted(map(tuple, got)) == [("1", 7, "submitted"), ("2", None, "abandoned"), ("3", None, "abandoned"), ("4", None, "open")]
