"""As-of join: each event gets the values of its key's latest mark at or before it.

A window over a key's whole history would put a heavy user in one task. Events
and marks are compared within (key, time bucket), and the mark that was valid
when a bucket began comes from one small row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 24 * 3600 * 1000


def latest_before(events: DataFrame, marks: DataFrame, key: str, at_ms: str, values: list[str], bucket_ms: int = DAY_MS) -> DataFrame:
    """``events`` with ``values`` of the latest row of ``marks`` with the same ``key`` and no greater ``at_ms``.

    Events before their key's first mark get NULLs. Both tables need ``key``
    and ``at_ms`` (epoch milliseconds), neither NULL, and ``marks`` one row for
    each pair of them. Events keep their columns and their number of rows.
    """
    event, mark = F.struct(*events.columns), F.struct(*values)
    bucket = F.floor(F.col(at_ms) / F.lit(bucket_ms)).alias("_bucket")
    rows = events.select(F.col(key).alias("_key"), F.col(at_ms).alias("_at"), bucket, event.alias("_event")).unionByName(
        marks.select(F.col(key).alias("_key"), F.col(at_ms).alias("_at"), bucket, mark.alias("_mark")), allowMissingColumns=True
    )
    buckets = rows.groupBy("_key", "_bucket").agg(F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("_key", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # At one instant marks come before events, as false sorts before true.
    so_far = Window.partitionBy("_key", "_bucket").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    valid = F.coalesce(F.last("_mark", ignorenulls=True).over(so_far), F.col("_carried"))
    found = rows.join(carried, ["_key", "_bucket"]).withColumn("_valid", valid).where("_event IS NOT NULL")
    return found.select("_event.*", *(F.col("_valid")[v].alias(v) for v in values))
