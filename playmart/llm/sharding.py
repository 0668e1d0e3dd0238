"""Even shards from sampled splitters.

Documents are ordered by a hash of their text and then of their id, so equal
texts stand together and the order does not follow any source. A sample in
which a document's chance is in proportion to its size gives keys at whose
quantiles the order is cut into ranges. A range with over twice its even share
of rows, or more than one task should sort, is subdivided by a hash of the id,
however many copies of one text it holds. The exact sizes of all ranges, summed in order, then give every
document its place in the whole corpus, and the shard is the fortieth (or
n-th) part of the corpus that the middle of the document falls into. So the
sample only decides how the work is spread; shard sizes differ by about one
document.

Built-in DataFrame functions only. A NULL text has no bytes, an empty table
gives no rows, and repeated rows get slots of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.storage import documents, written

ROW_OVERHEAD = 16
SAMPLE_KEYS = 4000
RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 200_000


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, by a binary search in nested conditions."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(key < splitters[mid], search(low, mid)).otherwise(search(mid + 1, high))

    return search(0, len(splitters))


def sampled_splitters(keyed: DataFrame, total: int, ranges: int, sample_keys: int = SAMPLE_KEYS) -> list[int]:
    """Keys that cut ``keyed`` (key, place, size) into ranges of about equal size.

    A row is drawn if a hash of its place is under its share of ``sample_keys``
    draws, so a repeated run draws the same rows. About ``sample_keys`` keys
    reach the driver, whatever the size of the table.
    """
    chance = (F.xxhash64("place", F.lit("draw")).cast("double") / F.lit(2.0**64) + 0.5) * F.lit(float(total))
    drawn = sorted(r.key for r in keyed.where(chance < F.col("size") * F.lit(float(sample_keys))).select("key").collect())
    return sorted({drawn[i * len(drawn) // ranges] for i in range(1, ranges)}) if drawn else []


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row; slots count from 0 in each shard."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = written(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.xxhash64(F.col(id_col)).alias("place"),
        ),
        "shard-keys",
    )
    total, n_rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    splitters = sampled_splitters(keyed, total, shards * RANGES_PER_SHARD)
    ranged = keyed.withColumn("range", _range_of(F.col("key"), splitters))

    most = min(rows_per_range, 2 * n_rows // (shards * RANGES_PER_SHARD) + 1)
    rows = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    parts = {r.range: -(-r.n // most) for r in rows.where(F.col("n") > most).collect()}
    part = F.lit(0)
    for number, n in parts.items():
        part = F.when(F.col("range") == number, F.pmod(F.col("place"), F.lit(n)).cast("int")).otherwise(part)
    ranged = ranged.withColumn("part", part)

    sizes = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "range", "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "place", "doc_id", "text_crc32", "size")
    placed = (
        ranged.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(inside))
        .join(starts, ["range", "part"])
        .withColumn("middle", F.col("bytes_before") + F.col("upto") - F.col("size") / 2)
        .select(
            "doc_id", "size", "text_crc32",
            F.least(F.floor(F.col("middle") * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("row"),
        )
    )
    placed = written(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return assign_shards(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
