"""Streaming jobs over log files as they are delivered.

The source is a folder of Parquet log files read with ``readStream``; each
trigger takes at most ``files_per_trigger`` new files, and the checkpoint
folder records which files were taken, so a restart neither skips nor repeats
files. Sinks use ``foreachBatch`` and write each micro-batch to a folder named
by its batch id with overwrite, so a batch replayed after a failure replaces
its own output instead of duplicating it.

Aggregates that must tolerate late lines declare an event-time watermark of
four days (three days late plus one re-delivery day) and run in update mode:
every batch writes the new totals of the groups it changed, and the current
value of a group is its row from the latest batch.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.predicates import is_play, known_user
from playmart.functions.time import epoch_ms_to_timestamp, utc_date
from playmart.operators.dedup import keep_first
from playmart.operators.ids import dense_ids
from playmart.plans.reports import sessions_from_instants
from playmart.plans.star import build_songplays, plays
from playmart.schemas import EVENT_COLUMNS, LOG_SCHEMA, SONGPLAYS
from playmart.session import fresh_dir
from playmart.sources import lake

LATENESS = "4 days"
LATENESS_MS = 4 * 24 * 3600 * 1000
# A gap of exactly thirty minutes continues a session, one of a millisecond more ends it.
SESSION_GAP = "30 minutes 500 microseconds"


def log_stream(spark: SparkSession, folder: str, files_per_trigger: int = 8) -> DataFrame:
    """The log files under ``folder`` as an unbounded table of event lines."""
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
        .select(*LOG_SCHEMA.fieldNames())
    )


def _run(stream: DataFrame, checkpoint: str, sink, mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def _latest_per_key(spark: SparkSession, out: str, schema: str, keys: list[str]) -> DataFrame:
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(out)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return keep_first(rows, keys, [("batch_id", False)], values)


def _staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once and read back, for work that uses it several times."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------- songplays

def ingest_songplays(
    stream: DataFrame, songs: DataFrame, artists: DataFrame, lake_root: str, checkpoint: str
) -> StreamingQuery:
    """Keep the lake's songplays current: each batch appends the grains not yet loaded.

    Re-delivered and late lines find their grain already present (the check
    reads only the months the batch touches) and add nothing; a replayed
    batch likewise appends only what a failed attempt did not. ``songs`` and
    ``artists`` are built once, when the stream starts, and each batch's facts
    once, into the shared checkpoint folder.
    """
    spark = stream.sparkSession
    songs, artists = _staged(songs, "songs"), _staged(artists, "artists")
    empty = spark.createDataFrame([], SONGPLAYS.schema)
    lake.write_table(empty, lake_root, SONGPLAYS, mode="ignore")

    def sink(batch: DataFrame, batch_id: int) -> None:
        facts = _staged(build_songplays(plays(batch), songs, artists, ids="fast").drop("songplay_id"), "batch-songplays")
        months = [(r["year"], r["month"]) for r in facts.select("year", "month").distinct().collect()]
        if not months:
            return
        in_months = F.lit(False)
        for y, m in months:
            in_months = in_months | ((F.col("year") == y) & (F.col("month") == m))
        current = lake.read_table(spark, lake_root, SONGPLAYS)
        existing = current.where(in_months).select(*SONGPLAYS.grain)
        new = facts.join(existing, list(SONGPLAYS.grain), "left_anti")
        last_id = current.agg(F.max("songplay_id")).first()[0] or 0
        numbered = dense_ids(new, "start_time", ["user_id", "session_id"], "_n").withColumn(
            "songplay_id", F.col("_n") + F.lit(last_id)
        )
        lake.write_table(numbered, lake_root, SONGPLAYS, mode="append")

    return _run(stream, checkpoint, sink)


# ---------------------------------------------------- windowed aggregates

def plays_per_hour(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Plays per event-time hour, state kept until the watermark passes."""
    counts = (
        stream.where(is_play() & F.col("ts").isNotNull())
        .withColumn("event_time", epoch_ms_to_timestamp("ts"))
        .withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(F.col("window.start").alias("window_start"), "plays")
    )
    return _run(counts, checkpoint, _batch_writer(out), mode="update")


def hourly_plays(spark: SparkSession, out: str) -> DataFrame:
    return _latest_per_key(spark, out, "window_start timestamp, plays bigint", ["window_start"])


def daily_user_plays(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Plays per (date, known listener), with a watermarked state per day."""
    counts = (
        stream.where(is_play() & F.col("ts").isNotNull() & known_user())
        .withColumn("event_time", epoch_ms_to_timestamp("ts"))
        .withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 day"), "userId")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(utc_date(F.col("window.start")).alias("date"), "userId", "plays")
    )
    return _run(counts, checkpoint, _batch_writer(out), mode="update")


def daily_listeners_so_far(spark: SparkSession, out: str) -> DataFrame:
    per_user = _latest_per_key(spark, out, "date date, userId string, plays bigint", ["date", "userId"])
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").cast("bigint").alias("plays")
    )


# ------------------------------------------------------------ per user

USER_ORDER = [("ts", False), "level", "firstName", "lastName", "gender"]
USER_STATE = "userId string, ts bigint, level string, firstName string, lastName string, gender string, version bigint"


def users_latest(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep one users table current: each batch upserts the users of its plays.

    A later play wins, however late it arrives. Versions of the table take turns
    in two folders, so a batch that fails or is replayed always starts from the
    whole table before it.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = lake.read_if_written(spark, f"{out}/users_{(batch_id + 1) % 2}", USER_STATE).drop("version")
        seen = plays(batch).where(F.col("userId").isNotNull()).select(*before.columns)
        merged = keep_first(before.unionByName(seen), ["userId"], USER_ORDER)
        merged.withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{out}/users_{batch_id % 2}")

    return _run(stream, checkpoint, sink)


def current_users(spark: SparkSession, out: str) -> DataFrame:
    """The users table as of the last batch: for each user, the attributes of the latest play."""
    versions = [lake.read_if_written(spark, f"{out}/users_{n}", USER_STATE) for n in (0, 1)]
    newest = max(versions, key=lambda v: v.agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0])
    return newest.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )


def activity_instants(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Events and plays per (known user, instant), batch by batch, for sessionizing."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("ts").isNotNull() & known_user())
        known.groupBy("userId", "ts").agg(
            F.count(F.lit(1)).alias("_events"), F.count(F.when(is_play(), 1)).alias("_plays")
        ).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _run(stream, checkpoint, sink)


def sessions_so_far(spark: SparkSession, out: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    rows = spark.read.schema("userId string, ts bigint, _events bigint, _plays bigint, batch_id bigint").parquet(out)
    instants = rows.groupBy("userId", "ts").agg(F.sum("_events").alias("_events"), F.sum("_plays").alias("_plays"))
    return sessions_from_instants(instants, gap_ms)


def closed_sessions(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Emit each session once, when the watermark has passed its end by more than the gap.

    Open sessions live in streaming state. Lines of a task are merged into
    sessions before the shuffle, so a very active user travels as few rows.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    sessions = (
        stream.where(F.col("ts").isNotNull() & known_user())
        .withColumn("event_time", epoch_ms_to_timestamp("ts"))
        .withWatermark("event_time", LATENESS)
        .groupBy("userId", F.session_window("event_time", SESSION_GAP))
        .agg(
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(is_play(), 1)).alias("plays"),
        )
        .select("userId", F.col("session_window.start").alias("session_start"), "session_end", "events", "plays")
    )
    return _run(sessions, checkpoint, _batch_writer(out))


def sessions_with_state(sessions: DataFrame, out: str) -> DataFrame:
    """``sessions`` of the whole log with ``emitted``: whether the stream has closed an equal one."""
    keys = ["userId", "session_start", "session_end", "events", "plays"]
    closed = sessions.sparkSession.read.schema(
        "userId string, session_start timestamp, session_end timestamp, events bigint, plays bigint"
    ).parquet(out)
    marked = sessions.select(*keys).join(closed.select(*keys, F.lit(True).alias("_closed")), keys, "left")
    return marked.select(*keys, F.coalesce("_closed", F.lit(False)).alias("emitted"))


# ------------------------------------------------------------ dedup

def dedup_events(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep each event once, from the least file name among its copies.

    Copies arrive at most one file date apart, so a batch only checks kept
    events whose time lies within the lateness bound of its own. Where a later
    batch brings a copy from a lesser file, that copy is added and the one kept
    so far is listed as superseded.
    """
    spark = stream.sparkSession
    for name in ("events", "superseded"):
        spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{out}/{name}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = keep_first(batch, EVENT_COLUMNS, ["source_file"], ["source_file"])
        lo = batch.agg(F.min("ts")).first()[0]
        kept = _kept(spark, out)
        if lo is not None:
            kept = kept.where(F.col("ts").isNull() | (F.col("ts") >= F.lit(lo - LATENESS_MS)))
        found = first.join(kept.select(*EVENT_COLUMNS, F.col("source_file").alias("_kept"), F.lit(True).alias("_known")).alias("k"), _same_event(first, "k"), "left")
        better = found.where(F.col("_known").isNull() | (first["source_file"] < F.col("_kept")))
        fresh = _staged(better.select(*(first[c] for c in LOG_SCHEMA.fieldNames()), "_kept", "_known"), "fresh-events")
        fresh.where("_known").withColumn("source_file", F.col("_kept")).select(*LOG_SCHEMA.fieldNames()).write.mode("append").parquet(f"{out}/superseded")
        fresh.select(*LOG_SCHEMA.fieldNames()).write.mode("append").parquet(f"{out}/events")

    return _run(stream, checkpoint, sink)


def _same_event(events: DataFrame, other: str, columns: list[str] = EVENT_COLUMNS) -> Column:
    return reduce(and_, (events[c].eqNullSafe(F.col(f"{other}.{c}")) for c in columns))


def _kept(spark: SparkSession, out: str) -> DataFrame:
    """Events kept so far, without superseded copies, of which there are few."""
    events = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/events")
    superseded = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/superseded")
    return events.join(superseded.alias("s"), _same_event(events, "s", LOG_SCHEMA.fieldNames()), "left_anti")


def kept_events(spark: SparkSession, out: str) -> DataFrame:
    listed = ["ts", "userId", "sessionId", "itemInSession", "page", "song", "artist", "level", "source_file"]
    rest = [c for c in LOG_SCHEMA.fieldNames() if c not in listed]
    return _kept(spark, out).select(*listed, *rest)


# ------------------------------------------------------------ upgrades

def upgrade_outcomes(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Join each view of the upgrade page to the user's submissions in the 24 hours after it.

    Views wait in streaming state. One without a submission is emitted with a
    NULL as soon as the watermark has passed its 24 hours. Rows of all pages
    move the watermark on, so the page is looked at together with the time:
    a filter on the page alone would be applied before the watermark is taken.
    """
    known = stream.where(F.col("ts").isNotNull() & known_user()).withColumn("at", epoch_ms_to_timestamp("ts")).withWatermark("at", LATENESS)

    def seen(page: str) -> DataFrame:
        return known.where(F.when(F.col("at").isNotNull(), F.col("page")) == page)

    views = seen("Upgrade").select("userId", F.col("at").alias("viewed_at"))
    submitted = seen("Submit Upgrade").select(F.col("userId").alias("user"), F.col("at").alias("submitted_at"))
    in_time = F.expr("userId = user AND submitted_at >= viewed_at AND submitted_at <= viewed_at + INTERVAL 24 HOURS")
    return _run(views.join(submitted, in_time, "left_outer").select("userId", "viewed_at", "submitted_at"), checkpoint, _batch_writer(out))


def upgrade_views(log: DataFrame) -> DataFrame:
    """(userId, viewed_at) for every instant at which a user saw the upgrade page."""
    seen = log.where((F.col("page") == "Upgrade") & F.col("ts").isNotNull() & known_user())
    return seen.select("userId", epoch_ms_to_timestamp("ts").alias("viewed_at")).distinct()


def views_with_outcome(views: DataFrame, out: str) -> DataFrame:
    """Each of ``views`` with its earliest submission and ``outcome``: submitted, abandoned, or open if the stream still waits."""
    emitted = views.sparkSession.read.schema("userId string, viewed_at timestamp, submitted_at timestamp").parquet(out)
    first = emitted.groupBy("userId", "viewed_at").agg(F.min("submitted_at").alias("submitted_at"), F.lit(True).alias("_emitted"))
    outcome = F.when(F.col("submitted_at").isNotNull(), "submitted").when(F.col("_emitted"), "abandoned").otherwise("open")
    return views.join(first, ["userId", "viewed_at"], "left").select("userId", "viewed_at", "submitted_at", outcome.alias("outcome"))
