"""Top-k reports with explicit tie-breaks.

The input is always an aggregate (one row per group), so the sort is over
groups, not raw rows. A global top-k becomes ``TakeOrderedAndProject``: each
partition keeps its own k best and only those reach the final task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank_col`` = 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group; ranks 1..k within the group.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
