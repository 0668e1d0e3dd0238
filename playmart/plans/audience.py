"""How many listen: at one moment, over any period, and in every group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import known_user
from playmart.functions.time import epoch_ms_to_timestamp, utc_date
from playmart.plans.approx import SKETCH_LG_K
from playmart.plans.star import plays
from playmart.schemas import DAILY_LISTENERS
from playmart.sources import lake, tables

HOUR_MS = 3600 * 1000
DAY_MS = 24 * HOUR_MS
PERIODS = (1, 7, 28)


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return plays(tables.listen_events(spark, tables_dir))


# ---------------------------------------------------------- at one moment

def listening_times(staged: DataFrame) -> DataFrame:
    """(userId, start, end) in epoch ms: stretches in which a user is listening, none overlapping another.

    A play is on for its length in whole seconds. What an earlier play of the
    user covers is cut off. The latest end so far is kept within (user, hour),
    with one row per hour carrying it on, so a heavy user is no hot task.
    """
    on = staged.where(known_user() & (F.col("length") >= 1) & ~F.isnan("length")).select(
        "userId", F.col("ts").alias("start"), (F.col("ts") + F.floor("length") * 1000).alias("end"), F.floor(F.col("ts") / HOUR_MS).alias("hour")
    ).distinct()
    hours = on.groupBy("userId", "hour").agg(F.max("end").alias("_end"))
    carried = hours.select("userId", "hour", F.max("_end").over(_ordered(["userId"], "hour")).alias("_carried"))
    latest = F.greatest(F.max("end").over(_ordered(["userId", "hour"], "start", "end")), F.col("_carried"))
    return on.join(carried, ["userId", "hour"]).withColumn("start", F.greatest("start", latest)).where("end > start").select("userId", "start", "end")


def _ordered(keys: list[str], *order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def peak_by_day(times: DataFrame) -> DataFrame:
    """(date, peak, peak_at) for every date on which someone listens.

    Starts count one up and ends one down. The running total is summed within
    hours; the totals before each hour are one row per hour of the log.
    """
    changes = times.select(F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    span = times.agg(F.floor(F.min("start") / DAY_MS).alias("first"), F.floor(F.max("end") / DAY_MS).alias("last")).where("first IS NOT NULL")
    midnights = span.select(F.explode(F.sequence("first", "last")).alias("day")).select((F.col("day") * DAY_MS).alias("at"), F.lit(0).alias("change"))
    instants = changes.union(midnights).groupBy("at", F.floor(F.col("at") / HOUR_MS).alias("hour")).agg(F.sum("change").alias("change"))
    hours = instants.groupBy("hour").agg(F.sum("change").alias("_sum"))
    carried = hours.select("hour", F.coalesce(F.sum("_sum").over(_ordered([], "hour")), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = instants.join(carried, "hour").select("at", (F.col("_before") + F.sum("change").over(so_far)).alias("listening"))
    best = counted.groupBy(F.floor(F.col("at") / DAY_MS).alias("day")).agg(F.max(F.struct("listening", (-F.col("at")).alias("early"))).alias("best"))
    peak_at = epoch_ms_to_timestamp(-F.col("best.early"))
    return best.where("best.listening > 0").select(utc_date(peak_at).alias("date"), F.col("best.listening").alias("peak"), peak_at.alias("peak_at"))


def peak_listeners_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most users listening at one moment of each day, and the first such moment."""
    return peak_by_day(listening_times(_plays(spark, tables_dir)))


# ------------------------------------------------------------ over periods

def store_daily_listeners(staged: DataFrame, lake_root: str) -> int:
    """Write one small summary of each day's listeners; returns the number of days."""
    known = staged.where(known_user())
    return lake.write_table(known.groupBy(utc_date("start_time").alias("date")).agg(F.hll_sketch_agg("userId", SKETCH_LG_K).alias("sketch")), lake_root, DAILY_LISTENERS)


def listeners_over(daily: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """(date, days, listeners) for every date of the stored summaries' span and every period that ends on it.

    The log isn't read: the summaries of a period's days are merged.
    """
    days = F.explode(F.array(*map(F.lit, periods))).alias("days")
    span = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL")
    wanted = span.select(F.explode(F.sequence("first", "last")).alias("date")).select("date", days)
    spread = daily.select("date", "sketch", days).select(F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))).alias("date"), "days", "sketch")
    merged = spread.groupBy("date", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"))
    return wanted.join(merged, ["date", "days"], "left").select("date", "days", F.coalesce("listeners", F.lit(0)).alias("listeners"))


def listeners_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners of the last day, week and four weeks at every date."""
    root = session.fresh_dir(spark, "daily-listeners")
    store_daily_listeners(_plays(spark, tables_dir), root)
    return listeners_over(lake.read_table(spark, root, DAILY_LISTENERS))


# --------------------------------------------------------------- by group

def plays_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners for every mix of month, level and location, with all subtotals.

    Plays are counted by user first, so the eight groupings multiply those
    counts and not the log.
    """
    groups = ["month", "level", "location"]
    staged = _plays(spark, tables_dir).withColumn("month", F.to_date(F.date_trunc("month", "start_time")))
    per_user = staged.groupBy(*groups, F.when(known_user(), F.col("userId")).alias("user")).agg(F.count(F.lit(1)).alias("n"))
    totalled: list[Column] = [(F.grouping(g) == 1).alias(f"all_{g}s") for g in groups]
    return per_user.cube(*groups).agg(*totalled, F.sum("n").alias("plays"), F.count_distinct("user").alias("listeners"))


PEAK_SQL = """
WITH p AS (
  SELECT userId, ts AS s, ts + CAST(floor(length) AS BIGINT) * 1000 AS e FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '' AND length >= 1 AND NOT isnan(length)),
t AS (SELECT s AS t FROM p UNION SELECT unnest(range((SELECT min(s) FROM p) // 86400000, (SELECT max(e) FROM p) // 86400000 + 1)) * 86400000),
n AS (SELECT t, count(DISTINCT userId) AS n FROM t JOIN p ON s <= t AND e > t GROUP BY t)
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS date, n AS peak, make_timestamp(t * 1000) AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY t // 86400000 ORDER BY n DESC, t) = 1
"""
PERIODS_SQL = """
WITH p AS (
  SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
d AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM p), (SELECT max(day) FROM p), INTERVAL 1 DAY)) AS DATE) AS date)
SELECT date, days, (SELECT count(DISTINCT userId) FROM p WHERE day > date - days AND day <= date) AS listeners
FROM d, (VALUES (1), (7), (28)) v(days)
"""
CUBE_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, level, location, nullif(userId, '') AS u
  FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT month, level, location, grouping(month) = 1 AS all_months, grouping(level) = 1 AS all_levels, grouping(location) = 1 AS all_locations,
       count(*) AS plays, count(DISTINCT u) AS listeners
FROM p GROUP BY CUBE (month, level, location)
"""
