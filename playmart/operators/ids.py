"""Dense, repeatable row numbers without a single-task global sort.

A global ``row_number()`` over the whole table runs in one task. Instead the
rows are numbered inside time buckets (which preserve the order because the
first order column is the time), the bucket sizes are prefix-summed over the
small table of bucket counts, and the offsets are joined back. The result
equals a global ``row_number()`` in the same order.

The offsets table has one row per non-empty bucket, so its size is bounded by
the time span divided by the bucket width, not by the row count; adaptive
execution broadcasts it once its measured size is under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir, fresh_dir

DEFAULT_BUCKET_SECONDS = 60


def dense_ids(
    df: DataFrame,
    time_col: str,
    tie_cols: Sequence[str],
    id_col: str = "row_id",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``id_col`` = 1..N in order (time_col, *tie_cols), NULLs last.

    ``time_col`` must be a non-NULL timestamp; ties are ordered by
    ``tie_cols`` ascending with NULLs last. The rows are needed twice, for the
    bucket sizes and for the numbering, so they are computed once and kept in
    the shared checkpoint folder, as Parquet: a checkpoint holds plain rows and
    takes several times the space.
    """
    staged = fresh_dir(df.sparkSession, "numbered")
    df.write.parquet(staged)
    df = df.sparkSession.read.schema(df.schema).parquet(staged)
    width = int(bucket_seconds) * 1_000_000
    bucketed = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(time_col)) / F.lit(width)))
    order = [F.col(time_col).asc()] + [F.col(c).asc_nulls_last() for c in tie_cols]
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    offsets = (
        bucketed.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_bucket", "_offset")
    )
    return (
        local.join(offsets, "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def ranked(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 0, 1, ... within each of ``groups`` (non-NULL values) in the given order.

    The rows are sorted over all tasks and kept in the shared checkpoint folder,
    so no task holds a whole group. What is joined back is one row per group and
    sorted partition: how many rows of the group come before.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*groups, *order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    sizes = placed.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(offsets, [*groups, "_part"]).withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
