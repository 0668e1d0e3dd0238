"""Gap-based sessionization that does not put one user's whole history in a task.

A session starts at a user's first event and whenever the gap to the previous
event exceeds ``gap_ms``. The obvious plan, a window partitioned by user,
sends a heavy user's entire history to one task. Here the window is
partitioned by (user, time bucket) instead, and the only cross-bucket facts,
"the last event before this bucket" and "the session open when this bucket
begins", come from small per-(user, bucket) summaries whose size is bounded by
the time span divided by the bucket width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 6 * 3600 * 1000
# For work on every raw event: a heavy user's rows within ten minutes stay few.
FINE_BUCKET_MS = 10 * 60 * 1000


def assign_sessions(
    events: DataFrame,
    key: str,
    ts_ms: str,
    gap_ms: int,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    start_col: str = "session_start_ms",
) -> DataFrame:
    """Add ``start_col``: epoch ms of the first event of the row's session.

    ``key`` and ``ts_ms`` (epoch milliseconds) must be non-NULL. A gap of
    exactly ``gap_ms`` continues the session.
    """
    ev = events.withColumn("_b", F.floor(F.col(ts_ms) / F.lit(bucket_ms)))
    by_key = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)

    prev_max = (
        ev.groupBy(key, "_b")
        .agg(F.max(ts_ms).alias("_bmax"))
        .withColumn("_prev_max", F.max("_bmax").over(by_key))
        .select(key, "_b", "_prev_max")
    )
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts_ms)
    marked = (
        ev.join(prev_max, [key, "_b"])
        .withColumn("_prev", F.coalesce(F.lag(ts_ms).over(in_bucket), F.col("_prev_max")))
        .withColumn(
            "_start",
            F.when(
                F.col("_prev").isNull() | ((F.col(ts_ms) - F.col("_prev")) > F.lit(gap_ms)),
                F.col(ts_ms),
            ),
        )
        .withColumn(
            "_run_start",
            F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    carry = (
        marked.groupBy(key, "_b")
        .agg(F.max("_start").alias("_last_start"))
        .withColumn("_carry", F.max("_last_start").over(by_key))
        .select(key, "_b", "_carry")
    )
    return (
        marked.join(carry, [key, "_b"])
        .withColumn(start_col, F.coalesce(F.col("_run_start"), F.col("_carry")))
        .drop("_b", "_prev_max", "_prev", "_start", "_run_start", "_carry")
    )


def previous_values(
    events: DataFrame,
    keys: list[str],
    ts_ms: str,
    tie_cols: list[str],
    value_cols: list[str],
    bucket_ms: int = FINE_BUCKET_MS,
    prefix: str = "prev_",
    distinct: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the previous row.

    Rows are ordered per ``keys`` by (ts_ms, *tie_cols), NULLs last. Like
    ``lag`` over a window partitioned by the keys, but the window is split
    into time buckets; the previous row of a bucket's first row is the last
    row of the key's previous non-empty bucket, taken from a per-bucket
    summary. ``ts_ms`` must be non-NULL. ``distinct=True`` takes equal rows
    once; they are found where the windows need them, without a shuffle of
    their own.
    """
    ev = events.withColumn("_b", F.floor(F.col(ts_ms) / F.lit(bucket_ms)))
    if distinct:
        ev = ev.repartition(*keys, "_b").distinct()
    order_struct = F.struct(
        F.col(ts_ms).alias("_t"),
        *[F.struct(F.col(c).isNull(), F.col(c)).alias(f"_k{i}") for i, c in enumerate(tie_cols)],
        *[F.col(v).alias(f"_v{i}") for i, v in enumerate(value_cols)],
    )
    last_in_bucket = (
        ev.groupBy(*keys, "_b")
        .agg(F.max(order_struct).alias("_last"))
        .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
        .select(*keys, "_b", "_prev_last")
    )
    order = [F.col(ts_ms)] + [F.col(c).asc_nulls_last() for c in tie_cols]
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(*order)
    out = ev.join(last_in_bucket, [*keys, "_b"])
    first_in_bucket = F.row_number().over(in_bucket) == 1
    out = out.withColumns(
        {
            f"{prefix}{v}": F.when(first_in_bucket, F.col(f"_prev_last._v{i}")).otherwise(
                F.lag(v).over(in_bucket)
            )
            for i, v in enumerate(value_cols)
        }
    )
    out = out.withColumn("has_previous", F.when(first_in_bucket, F.col("_prev_last").isNotNull()).otherwise(True))
    return out.drop("_b", "_prev_last")
