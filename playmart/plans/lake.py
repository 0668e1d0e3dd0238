"""Jobs that write the lake: loads, full refresh, incremental day loads,
restarts from the file ledger, the users upsert and the play quarantine.

Jobs take input DataFrames and a lake root folder; they write with static
overwrite (stale partitions disappear) or append, and report what was written
by reading the written files back. Runnable wrappers write into a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import is_play, known_user, normal_form
from playmart.functions.time import file_date
from playmart.operators.ids import dense_ids
from playmart.plans import star
from playmart.plans.star import (
    build_artists, build_songplays, build_songs, build_time, build_users, plays,
)
from playmart.schemas import ARTISTS, LAKE_TABLES, SONGPLAYS, SONGS, TIME, USERS
from playmart.sources import json_files, lake, tables



LAST_PLAYS = "user_last_plays"


def _report(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    """(table_name, n_rows) for the rows each write reported."""
    return spark.createDataFrame(list(written.items()), "table_name string, n_rows bigint")


# ------------------------------------------------------------------ loads

def load_catalog(catalog: DataFrame, lake_root: str, cap: int = 0) -> DataFrame:
    """Write ``songs`` (by year, artist_id) and ``artists``; returns rows written."""
    return _report(catalog.sparkSession, {
        "songs": lake.write_table(build_songs(catalog), lake_root, SONGS, cap=cap),
        "artists": lake.write_table(build_artists(catalog), lake_root, ARTISTS, cap=cap),
    })


def last_plays(staged: DataFrame) -> DataFrame:
    """(user_id, last_ts): when each user last played, kept beside ``users`` so that late lines can't win over newer ones."""
    return staged.groupBy(F.col("userId").alias("user_id")).agg(F.max("ts").alias("last_ts"))


def load_activity(
    log: DataFrame, lake_root: str, songs: DataFrame, artists: DataFrame, cap: int = 0
) -> DataFrame:
    """Write ``users``, ``time`` (by year, month) and ``songplays`` (by year, month).

    The staged plays feed all three tables, so the projected plays are kept
    in memory (spilling to disk) for the duration of the job.
    """
    spark = log.sparkSession
    staged = plays(log).select(
        "userId", "firstName", "lastName", "gender", "level", "sessionId",
        "location", "userAgent", "song", "artist", "ts", "start_time",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {
            "users": lake.write_table(build_users(staged), lake_root, USERS, cap=cap),
            "time": lake.write_table(build_time(staged), lake_root, TIME, cap=cap),
            "songplays": lake.write_table(build_songplays(staged, songs, artists), lake_root, SONGPLAYS, cap=cap),
        }
        last_plays(staged).write.mode("overwrite").parquet(f"{lake_root}/{LAST_PLAYS}")
    finally:
        staged.unpersist()
    return _report(spark, written)


def full_refresh(catalog: DataFrame, log: DataFrame, lake_root: str, cap: int = 0) -> DataFrame:
    """Rebuild all five tables. Both inputs are resolved (DataFrames built,
    files listed) before any output is replaced. The fact looks songs and
    artists up in the same deduplicated dimensions that were written, so a
    capped write still resolves every play."""
    songs, artists = build_songs(catalog), build_artists(catalog)
    counts = load_catalog(catalog, lake_root, cap=cap).collect()
    counts += load_activity(log, lake_root, songs, artists, cap=cap).collect()
    return _report(catalog.sparkSession, {r["table_name"]: r["n_rows"] for r in counts})


def row_counts(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of the two staged inputs and the five tables, before any cap.

    A dimension has one row per key, so its rows are counted as distinct keys
    (NULL is one value), in one pass over each input. The fact holds only
    resolved plays, so it is built to be counted.
    """
    of_catalog = catalog.agg(
        F.count(F.lit(1)).alias("song_records"),
        F.count_distinct(F.struct("song_id")).alias("songs"),
        F.count_distinct(F.struct("artist_id", "artist_name")).alias("artists"),
    )
    of_log = log.where(is_play()).groupBy("ts", "userId").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("plays"),
        F.count_distinct(F.when(F.col("ts").isNotNull(), F.struct("userId"))).alias("users"),
        F.count_distinct("ts").alias("time"),
    )
    facts = build_songplays(plays(log), build_songs(catalog), build_artists(catalog), ids="fast")

    def listed(counts: DataFrame) -> DataFrame:
        rows = [F.struct(F.lit(name).alias("table_name"), F.col(name).alias("n_rows")) for name in counts.columns]
        return counts.select(F.inline(F.array(*rows)))

    return listed(of_catalog).union(listed(of_log)).union(listed(facts.agg(F.count(F.lit(1)).alias("songplays"))))


def refresh_from_json(spark: SparkSession, song_root: str, log_root: str, lake_root: str) -> DataFrame:
    """Rebuild all five tables from the JSON song files and log files under two folders; rows per table."""
    session.prepare(spark)
    return full_refresh(json_files.song_records(spark, song_root), json_files.log_events(spark, log_root), lake_root)


# ------------------------------------------------------- incremental load

def _log_before(log: DataFrame, day: dt.date) -> DataFrame:
    return log.where(file_date("source_file") < F.lit(day))


def _log_on(log: DataFrame, day: dt.date) -> DataFrame:
    return log.where(file_date("source_file") == F.lit(day))


def _months(df: DataFrame) -> list[tuple[int, int]]:
    # One row per calendar month touched: a bounded handful, safe to collect.
    return [(r["year"], r["month"]) for r in df.select("year", "month").distinct().collect()]


def _month_filter(months: list[tuple[int, int]]) -> F.Column:
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def append_day(
    log_day: DataFrame, lake_root: str, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Load one delivery day into an existing lake; returns the appended fact rows.

    New grains are appended to ``songplays`` (other partitions untouched),
    new instants to ``time``, and ``users`` is upserted with the day's latest
    plays. Grains already loaded (re-deliveries, repeated lines, a rerun of
    the same day) are not appended again.
    """
    spark = log_day.sparkSession
    staged = plays(log_day)
    fresh = build_songplays(staged, songs, artists, ids="fast").drop("songplay_id")
    months = _months(fresh)
    existing = lake.read_table(spark, lake_root, SONGPLAYS).where(_month_filter(months))
    new_rows = fresh.join(existing.select(*SONGPLAYS.grain), list(SONGPLAYS.grain), "left_anti")
    last_id = lake.read_table(spark, lake_root, SONGPLAYS).agg(F.max("songplay_id")).first()[0] or 0

    # Stage the new rows so that the append and the returned rows agree even
    # though the lake changes underneath the lazy plan.
    staging = session.fresh_dir(spark, "append")
    numbered = dense_ids(new_rows, "start_time", ["user_id", "session_id"], "_n").withColumn(
        "songplay_id", F.col("_n") + F.lit(last_id)
    )
    lake.write_table(numbered, staging, SONGPLAYS, mode="error")
    appended = lake.read_table(spark, staging, SONGPLAYS)
    lake.write_table(appended, lake_root, SONGPLAYS, mode="append")

    time_months = _months(build_time(staged))
    old_time = lake.read_table(spark, lake_root, TIME).where(_month_filter(time_months))
    new_time = build_time(staged).join(old_time.select("start_time"), "start_time", "left_anti")
    lake.write_table(new_time, lake_root, TIME, mode="append")

    upsert_users(staged, lake_root, staging)
    return appended.select(
        "start_time", "user_id", "session_id", "level", "song_id", "artist_id",
        "location", "user_agent", "year", "month",
    )


def upsert_users(staged: DataFrame, lake_root: str, staging_root: str) -> None:
    """Give the users seen in ``staged`` the attributes of these plays, unless the lake knows a later play."""
    spark = staged.sparkSession
    known = lake.read_if_written(spark, f"{lake_root}/{LAST_PLAYS}", "user_id string, last_ts bigint")
    seen = last_plays(staged)
    later = known.select(F.col("user_id").alias("_user"), F.col("last_ts").alias("_known"))
    winners = seen.join(later, F.col("user_id").eqNullSafe(F.col("_user")), "left").where("_known IS NULL OR last_ts >= _known")
    winners = winners.select(F.col("user_id").alias("_winner"))
    new = build_users(staged).join(winners, F.col("user_id").eqNullSafe(F.col("_winner")), "left_semi")
    old = lake.read_table(spark, lake_root, USERS).join(winners, F.col("user_id").eqNullSafe(F.col("_winner")), "left_anti")
    # The targets can't be overwritten while they are being read: stage first.
    lake.write_table(new.unionByName(old), staging_root, USERS, mode="overwrite")
    known.unionByName(seen).groupBy("user_id").agg(F.max("last_ts").alias("last_ts")).write.parquet(f"{staging_root}/{LAST_PLAYS}")
    lake.write_table(lake.read_table(spark, staging_root, USERS), lake_root, USERS)
    spark.read.parquet(f"{staging_root}/{LAST_PLAYS}").write.mode("overwrite").parquet(f"{lake_root}/{LAST_PLAYS}")


def recover_plays(log: DataFrame, catalog: DataFrame, lake_root: str) -> DataFrame:
    """Append the plays that ``songplays`` lacks only for the spelling of title or artist; returns them.

    Case and white space at the ends are ignored. Rows already in the table
    stay as they are, and new ids follow the greatest one, so a second run
    finds nothing to add.
    """
    spark = log.sparkSession
    existing = lake.read_table(spark, lake_root, SONGPLAYS)
    found = build_songplays(plays(log), match="spelling", catalog=catalog, ids="fast").drop("songplay_id")
    known = existing.select(*(F.col(c).alias(f"_{c}") for c in SONGPLAYS.grain))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SONGPLAYS.grain]
    last_id = existing.agg(F.max("songplay_id")).first()[0] or 0
    numbered = dense_ids(found.join(known, same, "left_anti"), "start_time", ["user_id", "session_id"], "_n")
    staging = session.fresh_dir(spark, "recovered")
    lake.write_table(numbered.withColumn("songplay_id", F.col("_n") + F.lit(last_id)), staging, SONGPLAYS, mode="error")
    recovered = lake.read_table(spark, staging, SONGPLAYS)
    lake.write_table(recovered, lake_root, SONGPLAYS, mode="append")
    return recovered


# ------------------------------------------------------------- erasure

def cancelled(log: DataFrame) -> DataFrame:
    """(user_id): users who confirmed a cancellation at any time."""
    confirmed = log.where((F.col("page") == "Cancellation Confirmation") & known_user())
    return confirmed.select(F.col("userId").alias("user_id")).distinct()


def forget_users(gone: DataFrame, lake_root: str) -> DataFrame:
    """Erase the users in ``gone`` (user_id) from the lake; rows removed and left per table.

    ``users``, ``songplays`` and the times of last plays are written anew
    without them, so no file keeps their rows. What is left is staged in the
    shared folder first, as a table can't replace itself while it is read.
    Tables that hold none of the users aren't touched.
    """
    spark = gone.sparkSession
    session.ensure_checkpoint_dir(spark)
    gone = gone.select("user_id").checkpoint()
    staging = session.fresh_dir(spark, "forget")
    counts = []
    for table in (USERS, SONGPLAYS):
        rows = lake.read_table(spark, lake_root, table)
        n_removed = rows.join(gone, "user_id", "left_semi").count()
        n_left = rows.count() - n_removed
        if n_removed:
            lake.write_table(rows.join(gone, "user_id", "left_anti"), staging, table)
            lake.write_table(lake.read_table(spark, staging, table), lake_root, table)
        counts.append((table.name, n_removed, n_left))
    last = lake.read_if_written(spark, f"{lake_root}/{LAST_PLAYS}", "user_id string, last_ts bigint")
    if last.join(gone, "user_id", "left_semi").limit(1).count():
        last.join(gone, "user_id", "left_anti").write.parquet(f"{staging}/{LAST_PLAYS}")
        spark.read.schema(last.schema).parquet(f"{staging}/{LAST_PLAYS}").write.mode("overwrite").parquet(f"{lake_root}/{LAST_PLAYS}")
    return spark.createDataFrame(counts, "table_name string, n_removed bigint, n_left bigint")


# ---------------------------------------------------------- restart load

def resume_load(
    log: DataFrame, ledger: DataFrame, lake_root: str, songs: DataFrame, artists: DataFrame,
    run_id: int,
) -> DataFrame:
    """Finish a stopped activity load; returns (source_file, n_plays) per file processed.

    Files with a committed ledger row are done; every other file is processed.
    Output a stopped run may have left is never trusted: the months the
    pending files touch are recomputed from every file and replaced whole
    (dynamic partition overwrite, other months untouched), users are rebuilt,
    and the ledger gets a committed row per processed file. The tables then
    hold the rows of an uninterrupted load; recomputed fact rows get ids above
    those of the months kept, so ids stay unique.
    """
    spark = log.sparkSession
    staging = session.fresh_dir(spark, "resume")
    committed = ledger.where(F.col("status") == "committed").select("source_file").distinct()
    pending_log = log.join(committed, "source_file", "left_anti")
    pending = pending_log.groupBy("source_file").agg(F.count(F.when(is_play(), 1)).alias("n_plays"))
    pending.write.mode("error").parquet(f"{staging}/processed")
    processed = spark.read.parquet(f"{staging}/processed")

    calendar = {"year": F.year("start_time"), "month": F.month("start_time")}
    months = _months(plays(pending_log).withColumns(calendar))
    redo = plays(log).withColumns(calendar).where(_month_filter(months)).drop("year", "month")

    kept_max = (
        lake.read_table(spark, lake_root, SONGPLAYS).where(~_month_filter(months))
        .agg(F.max("songplay_id")).first()[0] or 0
    )
    facts = build_songplays(redo, songs, artists).withColumn(
        "songplay_id", F.col("songplay_id") + F.lit(kept_max)
    )
    for table, rows in ((SONGPLAYS, facts), (TIME, build_time(redo))):
        staged_root = f"{staging}/recomputed"
        lake.write_table(rows, staged_root, table, mode="error")
        lake.write_table(
            lake.read_table(spark, staged_root, table), lake_root, table, mode="overwrite", dynamic=True
        )
    lake.write_table(build_users(plays(log)), staging, USERS, mode="error")
    lake.write_table(lake.read_table(spark, staging, USERS), lake_root, USERS)
    last_plays(plays(log)).write.mode("overwrite").parquet(f"{lake_root}/{LAST_PLAYS}")

    now = F.current_timestamp()
    attempts = ledger.groupBy("source_file").agg(F.max("attempt").alias("_a"))
    new_entries = processed.join(attempts, "source_file", "left").select(
        "source_file",
        F.lit(run_id).cast("bigint").alias("run_id"),
        (F.coalesce("_a", F.lit(0)) + 1).cast("int").alias("attempt"),
        F.lit("committed").alias("status"),
        now.alias("started_at"),
        now.alias("finished_at"),
    )
    # Only rows that the lake's own ledger lacks are added; nothing in it is replaced.
    path = f"{lake_root}/load_ledger"
    entries = ledger.unionByName(new_entries)
    known = lake.read_if_written(spark, path, ledger.schema).select("source_file", "attempt")
    entries.join(known, ["source_file", "attempt"], "left_anti").select(*ledger.columns).write.mode("append").parquet(path)
    return processed


# ------------------------------------------------------- users and rejects

def merge_users(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Previous users dimension merged with users seen playing.

    A user with plays takes the attributes of their latest play
    (``source='log'``); users without plays keep their snapshot row.
    """
    from_log = build_users(plays(log)).withColumn("source", F.lit("log"))
    kept = snapshot.join(from_log.select("user_id"), "user_id", "left_anti").select(
        "user_id", "first_name", "last_name", "gender", "level", F.lit("snapshot").alias("source")
    )
    return from_log.unionByName(kept)


def quarantine(log: DataFrame) -> DataFrame:
    """Play-like lines the load cannot use, with the reason."""
    looks_like_play = normal_form("page") == "nextsong"
    reason = F.when(F.col("ts").isNull(), "null_ts").when(~is_play(), "page_spelling")
    return (
        log.where(looks_like_play)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("source_file", "ts", "userId", "sessionId", "page", "song", "artist", "reason")
    )


# ------------------------------------------------------------- runnables

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return tables.catalog(spark, tables_dir), tables.listen_events(spark, tables_dir)


def catalog_lake_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write songs and artists from every song record; rows written per table."""
    catalog, _ = _inputs(spark, tables_dir)
    return load_catalog(catalog, session.fresh_dir(spark, "lake"))


def activity_lake_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write users, time and songplays from the log; rows written per table."""
    catalog, log = _inputs(spark, tables_dir)
    return load_activity(log, session.fresh_dir(spark, "lake"), build_songs(catalog), build_artists(catalog))


def lake_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    return full_refresh(catalog, log, session.fresh_dir(spark, "lake"))


def songplays_recover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays added to a loaded fact table after ignoring case and outer white space of title and artist."""
    catalog, log = _inputs(spark, tables_dir)
    root = session.fresh_dir(spark, "lake")
    lake.write_table(build_songplays(plays(log), build_songs(catalog), build_artists(catalog)), root, SONGPLAYS)
    return recover_plays(log, catalog, root)


def lake_forget_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase users who cancelled from a loaded lake. The catalog's tables hold no users and aren't needed."""
    catalog, log = _inputs(spark, tables_dir)
    root = session.fresh_dir(spark, "lake")
    load_activity(log, root, build_songs(catalog), build_artists(catalog))
    return forget_users(cancelled(log), root)


def json_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines that a JSON load would lose or damage, written apart from the lake."""
    session.prepare(spark)
    path = f"{session.fresh_dir(spark, 'rejects')}/log_lines"
    json_files.rejected_lines(tables.read_table(spark, tables_dir, "raw_log_lines")).write.parquet(path)
    return spark.read.parquet(path)


def lake_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    return row_counts(catalog, log)


def lake_capped_write(spark: SparkSession, tables_dir: str, cap: int = 5) -> DataFrame:
    """Test-mode refresh writing at most ``cap`` rows per table."""
    catalog, log = _inputs(spark, tables_dir)
    counts = full_refresh(catalog, log, session.fresh_dir(spark, "lake"), cap=cap)
    return counts.withColumnRenamed("n_rows", "n_written")


def lake_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The songs table as read back from its partitioned folders."""
    catalog, _ = _inputs(spark, tables_dir)
    root = session.fresh_dir(spark, "lake")
    lake.write_table(build_songs(catalog), root, SONGS)
    return lake.read_table(spark, root, SONGS)


def month_of_fact(spark: SparkSession, lake_root: str, year: int, month: int) -> DataFrame:
    """One month of songplays; the filter prunes to that month's folders."""
    facts = lake.read_table(spark, lake_root, SONGPLAYS)
    return facts.where((F.col("year") == year) & (F.col("month") == month))


def partition_pruned_month(spark: SparkSession, tables_dir: str, year: int = 2018, month: int = 11) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    root = session.fresh_dir(spark, "lake")
    lake.write_table(build_songplays(plays(log), build_songs(catalog), build_artists(catalog)), root, SONGPLAYS)
    return month_of_fact(spark, root, year, month)


def integrity_checks(spark: SparkSession, lake_root: str) -> DataFrame:
    """Violations per check on a written lake: duplicate grains and fact rows
    whose song, artist, user or time row is missing (NULL matches NULL)."""
    t = {name: lake.read_table(spark, lake_root, table) for name, table in LAKE_TABLES.items()}

    def grain(name: str, table: str, keys: list[str]) -> DataFrame:
        dup = t[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return dup.agg(F.lit(name).alias("check_name"), F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))

    def orphan(name: str, col: str, table: str, dim_col: str) -> DataFrame:
        facts = t["songplays"]
        keys = t[table].select(F.col(dim_col).alias("_k")).distinct()
        missing = facts.join(keys, facts[col].eqNullSafe(keys["_k"]), "left_anti")
        return missing.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("violations"))

    parts = [
        grain("songs_grain", "songs", ["song_id"]),
        grain("users_grain", "users", ["user_id"]),
        grain("time_grain", "time", ["start_time"]),
        grain("songplays_grain", "songplays", list(SONGPLAYS.grain)),
        orphan("fact_song", "song_id", "songs", "song_id"),
        orphan("fact_artist", "artist_id", "artists", "artist_id"),
        orphan("fact_user", "user_id", "users", "user_id"),
        orphan("fact_time", "start_time", "time", "start_time"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("violations").cast("bigint"))


def lake_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    root = session.fresh_dir(spark, "lake")
    full_refresh(catalog, log, root).collect()
    return integrity_checks(spark, root)


def latest_file_date(log: DataFrame) -> dt.date:
    return log.agg(F.max(file_date("source_file"))).first()[0]


def activity_daily_append(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Load files dated ``day`` (default: the latest) into a lake holding earlier days."""
    catalog, log = _inputs(spark, tables_dir)
    day = day or latest_file_date(log)
    root = session.fresh_dir(spark, "lake")
    songs, artists = build_songs(catalog), build_artists(catalog)
    load_activity(_log_before(log, day), root, songs, artists).collect()
    return append_day(_log_on(log, day), root, songs, artists)


def activity_load_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the stopped load recorded in the ledger, starting from its committed files."""
    catalog, log = _inputs(spark, tables_dir)
    ledger = tables.load_ledger(spark, tables_dir)
    root = session.fresh_dir(spark, "lake")
    songs, artists = build_songs(catalog), build_artists(catalog)
    committed = ledger.where(F.col("status") == "committed").select("source_file").distinct()
    # The lake as the stopped run left it: every committed file loaded.
    load_activity(log.join(committed, "source_file", "left_semi"), root, songs, artists).collect()
    run_id = ledger.agg(F.max("run_id")).first()[0] + 1
    return resume_load(log, ledger, root, songs, artists, run_id)


def users_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table after merging the previous snapshot with the log."""
    session.prepare(spark)
    log = tables.listen_events(spark, tables_dir)
    snapshot = tables.member_snapshot(spark, tables_dir)
    root = session.fresh_dir(spark, "lake")
    merge_users(snapshot, log).write.mode("overwrite").parquet(f"{root}/users")
    return spark.read.parquet(f"{root}/users")


def play_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected play lines, written to a quarantine folder beside the lake."""
    session.prepare(spark)
    log = tables.listen_events(spark, tables_dir)
    path = f"{session.fresh_dir(spark, 'lake')}/quarantine"
    quarantine(log).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ SQL oracles

USERS_UPSERT_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL),
l AS (SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, 'log' AS source
      FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level ASC NULLS LAST,
               firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST) AS rn FROM p)
      WHERE rn = 1)
SELECT * FROM l
UNION ALL
SELECT user_id, first_name, last_name, gender, level, 'snapshot' FROM member_snapshot
WHERE user_id NOT IN (SELECT user_id FROM l)
"""
FORGET_SQL = f"""
WITH gone AS (SELECT DISTINCT userId FROM listen_events WHERE page = 'Cancellation Confirmation' AND userId <> ''),
t AS (SELECT 'users' AS table_name, user_id FROM ({star.USERS_SQL})
      UNION ALL SELECT 'songplays', user_id FROM ({star.SONGPLAYS_SQL}))
SELECT table_name, count(userId) AS n_removed, count(*) - count(userId) AS n_left
FROM t LEFT JOIN gone ON user_id = userId GROUP BY table_name
"""

# The grains that a recovery adds.
RECOVERED_SQL = f"""
SELECT DISTINCT p.start_time, p.userId AS user_id, p.sessionId AS session_id
FROM ({star.STAGED_PLAYS_SQL}) p
JOIN song_records c ON lower(trim(p.song)) = lower(trim(c.title)) AND lower(trim(p.artist)) = lower(trim(c.artist_name))
WHERE NOT EXISTS (
  SELECT 1 FROM ({star.SONGPLAYS_SQL}) f
  WHERE f.start_time = p.start_time AND f.user_id IS NOT DISTINCT FROM p.userId
    AND f.session_id IS NOT DISTINCT FROM p.sessionId)
"""

QUARANTINE_SQL = """
SELECT source_file, ts, userId, sessionId, page, song, artist,
       CASE WHEN ts IS NULL THEN 'null_ts' ELSE 'page_spelling' END AS reason
FROM listen_events
WHERE lower(trim(page)) = 'nextsong' AND (ts IS NULL OR page <> 'NextSong')
"""

def _counts_sql(parts: dict[str, str], value: str = "n_rows") -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS {value} FROM ({sql})" for name, sql in parts.items()
    )


_S = {"songs": star.SONGS_SQL, "artists": star.ARTISTS_SQL, "users": star.USERS_SQL,
      "time": star.TIME_SQL, "songplays": star.SONGPLAYS_SQL}
CATALOG_LOAD_SQL = _counts_sql({k: _S[k] for k in ("songs", "artists")})
ACTIVITY_LOAD_SQL = _counts_sql({k: _S[k] for k in ("users", "time", "songplays")})
FULL_REFRESH_SQL = _counts_sql(_S)
ROW_COUNTS_SQL = _counts_sql({
    "song_records": "SELECT * FROM song_records",
    "plays": "SELECT * FROM listen_events WHERE page = 'NextSong'",
    **_S,
})
CAPPED_WRITE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, least(count(*), 5) AS n_written FROM ({sql})" for name, sql in _S.items()
)
READ_BACK_SQL = _S["songs"]
PRUNED_MONTH_SQL = f"SELECT * FROM ({_S['songplays']}) WHERE year = 2018 AND month = 11"
INTEGRITY_SQL = f"""
WITH songs AS ({_S['songs']}), artists AS ({_S['artists']}), users AS ({_S['users']}),
time AS ({_S['time']}), songplays AS ({_S['songplays']})
SELECT 'songs_grain' AS check_name, coalesce(sum(n), 0)::BIGINT AS violations
  FROM (SELECT count(*) AS n FROM songs GROUP BY song_id HAVING count(*) > 1)
UNION ALL SELECT 'users_grain', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM users GROUP BY user_id HAVING count(*) > 1)
UNION ALL SELECT 'time_grain', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM time GROUP BY start_time HAVING count(*) > 1)
UNION ALL SELECT 'songplays_grain', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM songplays GROUP BY start_time, user_id, session_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_song', count(*) FROM songplays f
  WHERE NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id IS NOT DISTINCT FROM f.song_id)
UNION ALL SELECT 'fact_artist', count(*) FROM songplays f
  WHERE NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id IS NOT DISTINCT FROM f.artist_id)
UNION ALL SELECT 'fact_user', count(*) FROM songplays f
  WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id IS NOT DISTINCT FROM f.user_id)
UNION ALL SELECT 'fact_time', count(*) FROM songplays f
  WHERE NOT EXISTS (SELECT 1 FROM time t WHERE t.start_time IS NOT DISTINCT FROM f.start_time)
"""
