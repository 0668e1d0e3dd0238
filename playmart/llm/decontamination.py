"""Documents that hold passages of benchmark items.

A prefix-filtered set join. The shingles are single words; a window of an item
(13 consecutive words, or the whole item if it is shorter) can occur in a
document only if all its words do, so a prefix of one word is enough when the
words are ordered by rarity: the window's rarest word in the corpus. Documents
are joined to windows on that word alone. The word's place in the window fixes
where the window would start, which must leave room for all its words (the
positional and length bounds). What is left is compared word by word.

Only built-in DataFrame functions run. Joins are planned from measured sizes:
a few benchmark windows are broadcast, very many are shuffled. Frequent words
never act as join keys unless an item consists of nothing else.

A NULL text has no words; such documents are clean and such items match
nothing. Repeated document rows are judged one by one, equal items all count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.storage import documents, written
from playmart.sources.tables import read_table

WINDOW_WORDS = 13


def words_of(text: Column) -> Column:
    """Maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, words, n): the distinct windows of every item."""
    worded = items.select("item_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
    n = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - n + 1)
    return worded.select("item_id", F.explode(F.array_distinct(F.transform(starts, lambda i: F.slice("w", i, n)))).alias("words")).withColumn("n", F.size("words"))


def _anchored(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """(words, n, ids, anchor, at): each distinct window, its items, its rarest word and that word's place.

    Windows with a word that no document has are left out: they can't occur.
    """
    distinct = windows.groupBy("words", "n").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    spread = distinct.select("*", F.posexplode("words").alias("at", "anchor"))
    vocabulary = written(spread.select("anchor").distinct(), "benchmark-words")
    counts = (
        docs.select(F.explode(words_of(F.col("text"))).alias("anchor"))
        .join(vocabulary, "anchor", "left_semi")
        .groupBy("anchor").agg(F.count(F.lit(1)).alias("seen"))
    )
    rarest = spread.join(counts, "anchor", "left").groupBy("words", "n", "ids").agg(
        F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "anchor", "at")).alias("r")
    )
    return rarest.where("r.seen > 0").select("words", "n", "ids", "r.anchor", "r.at")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every row of ``docs`` as ``row``, with what it shares with ``items``.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``item_ids`` (items with an occurring window, sorted as text) and
    ``contaminated``: at least one word in twenty is hit. ``row`` is a struct
    of the input's columns, so their names can't clash with these.
    """
    anchored = written(_anchored(written(item_windows(items, window), "benchmark-windows"), docs), "benchmark-anchors")
    anchors = written(anchored.select("anchor").distinct(), "benchmark-anchor-words")
    places = (
        docs.select("doc_id", words_of(F.col("text")).alias("w"))
        .select("doc_id", F.size("w").alias("n_words"), F.posexplode("w").alias("pos", "anchor"))
    )
    candidates = written(
        places.join(anchors, "anchor", "left_semi")
        .join(anchored, "anchor")
        .withColumn("start", F.col("pos") - F.col("at") + 1)
        .where("start >= 1 AND start + n - 1 <= n_words")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_set(F.struct("start", "n", "words", "ids")).alias("candidates")),
        "benchmark-candidates",
    )
    worded = docs.select(F.struct("*").alias("row"), words_of(F.col("text")).alias("w"))
    hits = worded.join(candidates, F.col("row.doc_id").eqNullSafe(F.col("of")), "left").select(
        "row",
        F.size("w").cast("long").alias("n_words"),
        F.filter("candidates", lambda c: F.slice("w", c.start, c.n) == c.words).alias("hits"),
    )
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + h.n - 1))))
    counted = hits.select(
        "row",
        "n_words",
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("hits.ids"))), F.array().cast("array<string>")).alias("item_ids"),
    )
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that makes it contaminated."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
