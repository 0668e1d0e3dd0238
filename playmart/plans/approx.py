"""Approximate figures and sampling for very large logs.

Distinct counts use HLL sketches (``hll_sketch_agg``), which merge partially
on each executor, so no shuffle carries the distinct values
themselves. Quantiles use Spark's mergeable percentile summaries. Multi-column
keys are hashed with xxhash64 first, which treats NULL as a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import all_present, is_play, known_user
from playmart.functions.time import utc_date
from playmart.plans import profile
from playmart.plans.star import plays
from playmart.sources import tables

# log2 of the HLL sketch size: 2^14 buckets give a relative standard error
# of about 0.8%, so a 5% bound is six standard deviations away. Small
# cardinalities are held as exact coupon lists, so they are counted exactly.
SKETCH_LG_K = 14


def approx_distinct(col: F.Column | str) -> F.Column:
    """Distinct-count estimate from a mergeable HLL sketch (NULLs ignored)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))
# Percentile accuracy: the rank error is at most 1/accuracy of the population.
PERCENTILE_ACCURACY = 10_000
SESSION_QUANTILES = (0.5, 0.9, 0.99)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.listen_events(spark, tables_dir)


def approx_daily_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir)).where(known_user())
    return staged.groupBy(utc_date("start_time").alias("date")).agg(
        approx_distinct("userId").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct play times, user identities, songs and artist pairs."""
    log = _log(spark, tables_dir)
    catalog = tables.song_records(spark, tables_dir)
    candidates = log.where(is_play() & all_present("ts", "userId", "level"))

    def metric(name: str, df: DataFrame, value: F.Column) -> DataFrame:
        return df.agg(F.lit(name).alias("metric"), approx_distinct(value).alias("n"))

    # Distinct times do not depend on which row is kept per (ts, userId), so
    # they need no deduplication; identities are read from the kept rows.
    return (
        metric("play_times", candidates, F.col("ts"))
        .unionByName(metric("user_identities", profile.valid_plays(log),
                            F.xxhash64(*profile.IDENTITY)))
        .unionByName(metric("songs", catalog, F.col("song_id")))
        .unionByName(metric("artist_pairs", catalog.where(F.col("artist_id").isNotNull()),
                            F.xxhash64("artist_id", "artist_name")))
    )


def approx_heavy_songs(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """(song, artist) pairs with at least ``share`` of all plays.

    Counts are exact per pair (partial aggregation keeps the shuffle to one
    row per pair and partition); the total is a scalar subquery.
    """
    staged = plays(_log(spark, tables_dir))
    total = staged.agg(F.count(F.lit(1)))
    counts = staged.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return counts.where(F.col("plays") >= F.lit(share) * total.scalar())


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir).where(F.col("ts").isNotNull())
    per_session = log.groupBy("userId", "sessionId").agg(F.count(F.when(is_play(), 1)).alias("plays"))
    qs = F.percentile_approx("plays", list(SESSION_QUANTILES), PERCENTILE_ACCURACY)
    return per_session.agg(qs.alias("_v")).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in SESSION_QUANTILES]).alias("q"), F.col("_v").alias("value")))
        .alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.value").cast("bigint").alias("value"))


def sampled_plays_by_month(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each staged play kept independently with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    staged = plays(_log(spark, tables_dir)).select(
        "userId", "sessionId", "song", "artist", "level", "ts", "start_time"
    )
    return staged.sample(withReplacement=False, fraction=fraction, seed=seed)
