"""Preparing a text corpus in five stages, from raw documents to token ids.

Each stage takes the documents that the one before kept, as a table with the
same columns, and is written before the next one reads it. NULL and empty texts
break a quality rule and go in the first stage. Of repeated documents the first
keeps its lines; the others lose theirs, and one empty document stays for all that
are left without text. Other columns than ``doc_id`` and ``text`` may have any
names and pass through unchanged, but for ``n_chars``, which follows the text. An
empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from playmart.llm.storage import documents, written
from playmart.sources.tables import read_table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier place in the corpus has."""
    changed = line_dedup.without_repeated_lines(docs)
    sizes = {f.name: F.length("text").cast(f.dataType).alias(f.name) for f in docs.schema if f.name == "n_chars"}
    own = {"text": F.col("text")} | sizes
    return changed.select(*(own.get(c, F.col("row")[c].alias(c)) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of every group of near copies."""
    return simhash.keep_representatives(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark")).where("NOT contaminated").select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids, text): token ids, with the text decoded from them."""
    return bpe.encode_and_decode(docs, bpe.tokenizer_file())


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", remove_repeated_lines),
    ("near-dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
