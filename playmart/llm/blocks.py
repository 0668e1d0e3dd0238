"""Bringing all pairs of rows of a key together in tasks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.storage import written

BLOCK_ROWS = 20_000


def pair_blocks(rows: DataFrame, key: str, item: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with a column ``block`` such that any two rows of a key share a block.

    Keys with one row are dropped, as they have no pair. A key of up to
    ``block_rows`` rows is one block. A larger one is dealt into parts by a
    hash of ``item``, and each two parts make a block: no block has more than
    about twice ``block_rows`` rows, however large the key. Keys are counted
    by a partial aggregate, and the counts are written before they are joined
    back, so that adaptive execution can split the join where a key is hot.
    ``rows`` is read twice, so it should be a written table or cheap to derive
    from one.
    """
    sizes = written(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "key-sizes")
    parts = F.ceil(F.col("_n") / block_rows).cast("int")
    mine = F.pmod(F.xxhash64(item), parts).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("_parts", parts)
        .withColumn("_mine", mine)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .where("_parts = 1 OR _mine != _other")
        .withColumn("block", F.struct(key, F.least("_mine", "_other").alias("a"), F.greatest("_mine", "_other").alias("b")))
        .drop("_n", "_parts", "_mine", "_other")
    )


def task_of(block: str, rows: int, rows_per_task: int = 5000) -> Column:
    """A task number for a column of block hashes, so that small blocks share a call of a Python function."""
    return F.pmod(F.col(block), F.lit(rows // rows_per_task + 1))


def link(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` (least member of each row's component) after linking left[i] with right[i]."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (up := labels[labels])).any():
            labels = up
