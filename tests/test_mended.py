"""Chains of links, odd white space, restarts, late plays and damaged JSON, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import is_blank, normal_form
from playmart.operators.components import component_labels, connected_components
from playmart.operators.dedup import keep_first
from playmart.plans import lake as L
from playmart.plans import reports, star
from playmart.plans.star import plays
from playmart.schemas import LOG_SCHEMA, USERS
from playmart.sources import json_files, lake, tables
from tests.conftest import duck_for
from tests.frames import assert_same_rows


def test_long_chain_is_one_component(spark):
    chain = spark.range(150).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(900, 901), (950, 950), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in component_labels(chain.union(apart), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(151)}, 900: 900, 901: 900, 950: 950}


def test_groups_link_their_members(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3)], "node string, group int")
    assert {tuple(r) for r in connected_components(rows, "node", "group").collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")}


def test_all_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("NextSong\t",), (" nextsong \n",), ("\t ",)], "page string")
    got = rows.select(normal_form("page").alias("n"), is_blank("page").alias("b")).collect()
    assert [tuple(r) for r in got] == [("nextsong", False), ("nextsong", False), ("", True)]


def _play(spark, user: str, ts: int, level: str, file: str):
    values = {"page": "NextSong", "userId": user, "ts": ts, "level": level, "source_file": file, "sessionId": 1}
    return spark.createDataFrame([tuple(values.get(f.name) for f in LOG_SCHEMA)], LOG_SCHEMA)


def test_late_older_play_keeps_newer_level(spark, scratch_dir):
    session.prepare(spark)
    songs, artists = (star.build_songs(c) if i == 0 else star.build_artists(c) for i, c in enumerate([spark.createDataFrame([], json_files.CATALOG_SCHEMA)] * 2))
    day = 86_400_000
    L.load_activity(_play(spark, "7", 1541000000000 + day, "paid", "a"), scratch_dir, songs, artists)
    levels = lambda: {r.user_id: r.level for r in lake.read_table(spark, scratch_dir, USERS).collect()}
    L.upsert_users(plays(_play(spark, "7", 1541000000000, "free", "b")), scratch_dir, session.fresh_dir(spark, "t"))
    assert levels() == {"7": "paid"}
    L.upsert_users(plays(_play(spark, "7", 1541000000000 + 2 * day, "free", "c")), scratch_dir, session.fresh_dir(spark, "t"))
    assert levels() == {"7": "free"}


def test_restart_from_the_ledger_it_wrote(spark, sf_small, scratch_dir):
    session.prepare(spark)
    catalog, log = tables.catalog(spark, sf_small), tables.listen_events(spark, sf_small)
    songs, artists = star.build_songs(catalog), star.build_artists(catalog)
    first_files = log.where(F.col("source_file") < "log_data/2018/12")
    L.load_activity(first_files, scratch_dir, songs, artists)
    ledger = tables.load_ledger(spark, sf_small).where(F.col("source_file") < "log_data/2018/12")
    all_files = log.select("source_file").distinct().count()
    done = ledger.where("status = 'committed'").select("source_file").distinct().count()
    assert L.resume_load(log, ledger, scratch_dir, songs, artists, 2).count() == all_files - done
    path = f"{scratch_dir}/load_ledger"
    written = spark.read.parquet(path)
    before = written.count()
    assert L.resume_load(log, written, scratch_dir, songs, artists, 3).count() == 0
    after = spark.read.parquet(path)
    assert after.count() == before
    assert after.where("status = 'committed'").select("source_file").distinct().count() == all_files


def test_json_fields_are_damaged_one_by_one(spark, tmp_path):
    folder = tmp_path / "log_data" / "2018" / "11"
    folder.mkdir(parents=True)
    # Lines made up for this test: a whole one, one cut off, text in a number field, a number in a text field, no object.
    lines = [
        '{"page": "NextSong", "ts": 5, "userId": "1", "length": 2.5, "device": {"os": "x"}}',
        '{"page": "NextSong", "ts": 6, "userId": "2',
        '{"page": "NextSong", "ts": "7", "userId": "3", "status": 1.5}',
        '{"page": "NextSong", "ts": 8, "userId": 4, "length": 3}',
        "[1]",
    ]
    (folder / "day.json").write_text("\n".join(lines))
    got = json_files.log_events(spark, str(tmp_path / "log_data")).select("page", "ts", "userId", "length", "source_file").collect()
    file = "log_data/2018/11/day.json"
    assert [tuple(r) for r in got] == [
        ("NextSong", 5, "1", 2.5, file), (None, None, None, None, file), ("NextSong", None, "3", None, file),
        ("NextSong", 8, "4", 3.0, file), (None, None, None, None, file),
    ]
    frame = spark.createDataFrame([("f", line) for line in lines], "source_file string, line string")
    rejected = {(lines.index(r.line), r.reason, r.field) for r in json_files.rejected_lines(frame).collect()}
    assert rejected == {(1, "broken", None), (2, "mistyped", "ts"), (2, "mistyped", "status"), (4, "broken", None)}


def test_fact_reads_the_log_once_and_month_counts_need_no_ids(spark, sf_small):
    plan = star.plays_by_month_level(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan


def test_churn_equals_sql(spark, sf_small):
    assert_same_rows(reports.listener_churn_by_week(spark, sf_small), duck_for(sf_small).execute(reports.CHURN_SQL).df())


def test_only_companions_that_can_be_ranked_are_sorted(spark):
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    # One session of 40 songs, and one in which songs 30 and 39 meet again.
    sessions = {1: range(40), 2: (30, 39)}
    rows = [("7", s, song) for s, songs in sessions.items() for song in songs]
    got = reports.companions(spark.createDataFrame(rows, "userId string, sessionId long, id long"), 3).collect()
    least = {(a, b, 1) for a in range(40) for b in [x for x in range(4) if x != a][:3]}
    assert len(got) == len(least) + 2
    assert {tuple(r) for r in got} == least | {(30, 39, 2), (39, 30, 2)}


def test_columns_that_order_are_shuffled_once(spark):
    rows = spark.createDataFrame([(1, "b", "x", 5), (1, "a", None, 6), (1, "a", "z", 7), (2, None, "y", 8)], "k int, name string, place string, n int")
    first = keep_first(rows, ["k"], ["name", "place"])
    assert {tuple(r) for r in first.collect()} == {(1, "a", "z", 7), (2, None, "y", 8)}
    shuffled = first._jdf.queryExecution().analyzed().children().apply(0).schema().simpleString()
    assert shuffled.count(":string") == 2
