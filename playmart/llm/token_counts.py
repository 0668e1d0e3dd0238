"""Counting the tokens of every document in flat token files.

A token file is a plain sequence of fixed-width little-endian ids in which an
end-of-document id follows each document. There is no index. Files are read in
blocks, each by one task: a vectorised comparison finds the separators. A
document may begin many blocks before the one with its separator, so a prefix
scan over the blocks of a file, one small row each, carries the place of the
last separator and the number of documents so far into every block.

Tokens after the last separator of a file are its last document. An empty file
has no documents; a separator that follows another ends a document of length 0.
A file whose size is no multiple of the id's width is refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.storage import written

BLOCK_BYTES = 32 << 20
BLOCKS_PER_TASK = 4


def _location(path: str) -> str:
    """The path as Arrow's file systems take it: escaped, and S3 under its plain name."""
    scheme, _, rest = path.partition(":")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, safe='/:@%')}"


def separators(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, block, ends, tokens): for every block the places of its separators, counted in tokens from the file's start."""
    block_bytes -= block_bytes % id_bytes
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    blocks = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes))).alias("block")
    )

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % id_bytes:
                    raise ValueError(f"{row['path']} has {row['length']} bytes, no multiple of {id_bytes}")
                system, path = fs.FileSystem.from_uri(_location(row["path"]))
                start = row["block"] * block_bytes
                with system.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, row["length"] - start), start), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + start // id_bytes
                yield pa.RecordBatch.from_pylist([{"file": row["path"], "block": row["block"], "ends": ends.tolist(), "tokens": row["length"] // id_bytes}], schema)

    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64())), ("tokens", pa.int64())])
    # The rows are tiny, so the number of tasks is stated; adaptive execution would merge them into one.
    tasks = -(-blocks.count() // BLOCKS_PER_TASK)
    return blocks.repartition(max(tasks, 1)).mapInArrow(scanned, "file string, block long, ends array<long>, tokens long")


def document_lengths(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, first_token, n_tokens) for every document of every file under ``folder``."""
    blocks = written(separators(spark, folder, end_id, id_bytes, block_bytes), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    carried = blocks.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("end_before"),
        (F.col("block") == F.max("block").over(whole)).alias("is_last"),
    )
    stitched = blocks.join(carried, ["file", "block"]).withColumn(
        "ends",
        F.when(
            F.col("is_last") & (F.coalesce(F.array_max("ends"), F.col("end_before")) < F.col("tokens") - 1),
            F.concat("ends", F.array("tokens")),
        ).otherwise(F.col("ends")),
    )
    # Each separator travels with the one before it, so that no row searches its block's list again.
    spans = stitched.select("file", "documents_before", F.concat(F.array("end_before"), F.col("ends")).alias("start"), F.col("ends").alias("end"))
    documents = spans.select("file", "documents_before", F.posexplode(F.arrays_zip("start", "end")).alias("nth", "span")).where("span.end IS NOT NULL")
    return documents.select(
        "file",
        (F.col("documents_before") + F.col("nth")).alias("document"),
        (F.col("span.start") + 1).alias("first_token"),
        (F.col("span.end") - F.col("span.start") - 1).alias("n_tokens"),
    )
