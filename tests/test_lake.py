"""Lake jobs: what they write, what they replace, and how they restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playmart import session
from playmart.plans import lake as L
from playmart.plans import star
from playmart.schemas import SONGPLAYS, SONGS, TIME, USERS
from playmart.sources import lake, tables
from tests.conftest import duck_for
from tests.frames import assert_same_rows


def _n(con, sql):
    return con.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def _as_dict(df, value="n_rows"):
    return {r["table_name"]: r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def expected_counts(sf_small):
    con = duck_for(sf_small)
    return {
        "songs": _n(con, star.SONGS_SQL),
        "artists": _n(con, star.ARTISTS_SQL),
        "users": _n(con, star.USERS_SQL),
        "time": _n(con, star.TIME_SQL),
        "songplays": _n(con, star.SONGPLAYS_SQL),
        "song_records": _n(con, "SELECT * FROM song_records"),
        "plays": _n(con, "SELECT * FROM listen_events WHERE page = 'NextSong'"),
    }


def test_full_refresh_counts_and_repeatable(spark, sf_small, scratch_dir, expected_counts):
    catalog, log = tables.catalog(spark, sf_small), tables.listen_events(spark, sf_small)
    session.prepare(spark)
    first = _as_dict(L.full_refresh(catalog, log, scratch_dir))
    second = _as_dict(L.full_refresh(catalog, log, scratch_dir))
    want = {k: expected_counts[k] for k in ("songs", "artists", "users", "time", "songplays")}
    assert first == want
    assert second == want


def test_refresh_removes_stale_month(spark, sf_small, scratch_dir):
    session.prepare(spark)
    catalog, log = tables.catalog(spark, sf_small), tables.listen_events(spark, sf_small)
    L.full_refresh(catalog, log, scratch_dir).collect()
    assert os.path.isdir(f"{scratch_dir}/songplays/year=2018/month=11")
    later = log.where(F.col("ts") >= F.lit(1543622400000))  # from 2018-12-01 UTC
    L.full_refresh(catalog, later, scratch_dir).collect()
    assert not os.path.exists(f"{scratch_dir}/songplays/year=2018/month=11")
    assert not os.path.exists(f"{scratch_dir}/time/year=2018/month=11")


def test_runnable_loads_and_row_counts(spark, sf_small, expected_counts):
    assert _as_dict(L.catalog_lake_load(spark, sf_small)) == {
        "songs": expected_counts["songs"], "artists": expected_counts["artists"]}
    assert _as_dict(L.activity_lake_load(spark, sf_small)) == {
        k: expected_counts[k] for k in ("users", "time", "songplays")}
    assert _as_dict(L.lake_row_counts(spark, sf_small)) == expected_counts


def test_capped_write(spark, sf_small):
    got = _as_dict(L.lake_capped_write(spark, sf_small, cap=5), "n_written")
    assert got == {t: 5 for t in ("songs", "artists", "users", "time", "songplays")}
    uncapped = _as_dict(L.lake_capped_write(spark, sf_small, cap=0), "n_written")
    assert uncapped["songs"] > 5


def test_read_back_keeps_types_and_text_keys(spark, sf_small, scratch_dir):
    session.prepare(spark)
    assert_same_rows(L.lake_read_back(spark, sf_small), duck_for(sf_small).execute(star.SONGS_SQL).df())
    # Made-up rows: an ID with leading zeros must not come back as a number.
    rows = spark.createDataFrame(
        [("S1", "t", "007", 2001, 1.5), ("S2", "u", "AR9", 0, 2.0)], SONGS.schema
    )
    lake.write_table(rows, scratch_dir, SONGS)
    back = lake.read_table(spark, scratch_dir, SONGS)
    assert back.schema == SONGS.schema
    assert sorted(r["artist_id"] for r in back.collect()) == ["007", "AR9"]
    empty = spark.createDataFrame([], SONGS.schema)
    lake.write_table(empty, f"{scratch_dir}/empty", SONGS)
    assert lake.read_table(spark, f"{scratch_dir}/empty", SONGS).count() == 0


def test_existing_path_is_refused(spark, scratch_dir):
    rows = spark.createDataFrame([("u1", "A", "B", "F", "free")], USERS.schema)
    lake.write_table(rows, scratch_dir, USERS, mode="error")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        lake.write_table(rows, scratch_dir, USERS, mode="error")


def test_partition_pruned_month(spark, sf_small):
    got = L.partition_pruned_month(spark, sf_small, 2018, 11)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    fact = star.fact_songplays(spark, sf_small).where("year = 2018 AND month = 11")
    assert got.schema == SONGPLAYS.schema
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, fact.collect()))


def test_integrity_all_zero(spark, sf_small):
    got = {r["check_name"]: r["violations"] for r in L.lake_integrity_check(spark, sf_small).collect()}
    assert len(got) == 8 and set(got.values()) == {0}


def test_daily_append_adds_new_grains_once(spark, sf_small):
    session.prepare(spark)
    catalog, log = tables.catalog(spark, sf_small), tables.listen_events(spark, sf_small)
    day = L.latest_file_date(log)
    root = session.fresh_dir(spark, "lake")
    songs, artists = star.build_songs(catalog), star.build_artists(catalog)
    L.load_activity(L._log_before(log, day), root, songs, artists).collect()
    before = {tuple(r) for r in lake.read_table(spark, root, SONGPLAYS).select(*SONGPLAYS.grain).collect()}
    appended = L.append_day(L._log_on(log, day), root, songs, artists)
    got = {tuple(r) for r in appended.select("start_time", "user_id", "session_id").collect()}
    day_fact = star.build_songplays(star.plays(L._log_on(log, day)), songs, artists, ids="fast")
    day_grains = {tuple(r) for r in day_fact.select(*SONGPLAYS.grain).collect()}
    assert got == day_grains - before
    again = L.append_day(L._log_on(log, day), root, songs, artists)
    assert again.count() == 0
    after = lake.read_table(spark, root, SONGPLAYS)
    assert after.count() == after.select(*SONGPLAYS.grain).distinct().count()
    assert after.select("songplay_id").distinct().count() == after.count()


def test_resume_equals_uninterrupted_load(spark, sf_small):
    session.prepare(spark)
    processed = L.activity_load_resume(spark, sf_small)
    con = duck_for(sf_small)
    want_files = con.execute(
        "SELECT source_file, count(*) FILTER (WHERE page = 'NextSong') FROM listen_events "
        "WHERE source_file NOT IN (SELECT source_file FROM load_ledger WHERE status = 'committed') GROUP BY 1"
    ).fetchall()
    assert sorted(map(tuple, processed.collect())) == sorted(want_files)


def test_resume_tables_match_full_load(spark, sf_small):
    session.prepare(spark)
    catalog, log = tables.catalog(spark, sf_small), tables.listen_events(spark, sf_small)
    ledger = tables.load_ledger(spark, sf_small)
    songs, artists = star.build_songs(catalog), star.build_artists(catalog)
    root = session.fresh_dir(spark, "lake")
    committed = ledger.where("status = 'committed'").select("source_file")
    L.load_activity(log.join(committed, "source_file", "left_semi"), root, songs, artists).collect()
    L.resume_load(log, ledger, root, songs, artists, run_id=99).collect()
    full = session.fresh_dir(spark, "lake")
    L.load_activity(log, full, songs, artists).collect()
    for table, cols in ((SONGPLAYS, [c for c in SONGPLAYS.columns if c != "songplay_id"]),
                        (TIME, TIME.columns), (USERS, USERS.columns)):
        a = lake.read_table(spark, root, table).select(*cols)
        b = lake.read_table(spark, full, table).select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table.name
    ids = lake.read_table(spark, root, SONGPLAYS).select("songplay_id")
    assert ids.distinct().count() == ids.count()
    new_ledger = spark.read.parquet(f"{root}/load_ledger")
    assert new_ledger.where("run_id = 99 AND status = 'committed'").count() > 0


def test_users_upsert_and_quarantine_match_sql(spark, odd_dir):
    con = duck_for(odd_dir)
    assert_same_rows(L.users_snapshot_upsert(spark, odd_dir), con.execute(L.USERS_UPSERT_SQL).df())
    assert_same_rows(L.play_log_quarantine(spark, odd_dir), con.execute(L.QUARANTINE_SQL).df())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_cancelled_users_leave_no_row(spark, request, which, scratch_dir):
    tables_dir = request.getfixturevalue(which)
    session.prepare(spark)
    catalog, log = tables.catalog(spark, tables_dir), tables.listen_events(spark, tables_dir)
    L.load_activity(log, scratch_dir, star.build_songs(catalog), star.build_artists(catalog))
    first = L.forget_users(L.cancelled(log), scratch_dir)
    assert_same_rows(first, duck_for(tables_dir).execute(L.FORGET_SQL).df())
    for name in ("users", "songplays", L.LAST_PLAYS):
        kept = spark.read.parquet(f"{scratch_dir}/{name}")
        assert kept.join(L.cancelled(log), "user_id", "left_semi").count() == 0
    again = _as_dict(L.forget_users(L.cancelled(log), scratch_dir), "n_removed")
    assert again == {"users": 0, "songplays": 0}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_misspelt_plays_are_recovered_once(spark, request, which, scratch_dir):
    tables_dir = request.getfixturevalue(which)
    session.prepare(spark)
    catalog, log = tables.catalog(spark, tables_dir), tables.listen_events(spark, tables_dir)
    facts = star.build_songplays(star.plays(log), star.build_songs(catalog), star.build_artists(catalog))
    before = lake.write_table(facts, scratch_dir, SONGPLAYS)
    added = L.recover_plays(log, catalog, scratch_dir)
    assert_same_rows(added.select(*SONGPLAYS.grain), duck_for(tables_dir).execute(L.RECOVERED_SQL).df())
    after = lake.read_table(spark, scratch_dir, SONGPLAYS)
    assert after.count() == after.select("songplay_id").distinct().count() == before + added.count()
    assert L.recover_plays(log, catalog, scratch_dir).count() == 0
