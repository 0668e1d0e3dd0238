"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens that cover the same bytes, so a token of
one overlaps some tokens of the other. Where both have a token's end at one
byte, the text is cut into groups. The ends of both sequences are merged, and
every step of the merge is at one overlapping pair.

The merge is divided by *merge path*: of the grid with one sequence along each
side, every n-th diagonal is searched for the point at which the merge crosses
it. Between two such points lies the same amount of work, whatever the texts
look like, so all pieces are merged side by side, a step of each at a time. A
group may begin in one piece and end in a later one; the pieces' group ends in
order stitch them together.

How often two ids are linked is counted in documents of the whole corpus.
Documents are aligned in batches that carry their distinct pairs once, so the
counts are asked for by batch and pair, not by every link.

A document has no tokens if its text is NULL or empty, or if the joined tokens
of one tokenizer don't give the text with a space before it (for example as it
normalises characters). Text that looks like a special token is plain text.
Repeated rows count as documents of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.bpe import Encoder, byte_pieces, read_definition, split_words, tokenizer_file, without_special_tokens
from playmart.llm.storage import documents, small_batches, written
from playmart.llm.word_table import WordTable

PIECE_STEPS = 1024
BATCH_BYTES = 6 << 20
ID_BITS = 32


def crossing_points(one: np.ndarray, other: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` merged values come from ``one``, for each ``d`` of ``diagonals``; at ties ``one`` goes first."""
    low, high = np.maximum(diagonals - len(other), 0), np.minimum(diagonals, len(one))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        later = open_ & (one[np.minimum(middle, len(one) - 1)] <= other[np.clip(diagonals - 1 - middle, 0, len(other) - 1)])
        low, high = np.where(later, middle + 1, low), np.where(open_ & ~later, middle, high)
    return low


def overlaps(one: np.ndarray, other: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens (i, j) in order, and the last tokens (i, j) of every group.

    ``one`` and ``other`` are the ends of tokens that cover the same bytes without gaps.
    """
    total = len(one) + len(other)
    begins = np.arange(0, total, steps)
    i = crossing_points(one, other, begins)
    j = begins - i
    path = np.zeros((2, steps, len(begins)), np.int64)
    for step in range(steps):
        path[0, step], path[1, step] = i, j
        first = one[np.minimum(i, len(one) - 1)] <= other[np.minimum(j, len(other) - 1)]
        first &= i < len(one)
        i, j = i + first, j + ~first
    i, j = path.transpose(0, 2, 1).reshape(2, -1)[:, :total]
    inside = (i < len(one)) & (j < len(other))
    i, j = i[inside], j[inside]
    linked = np.where(i > 0, one[i - 1], 0) < other[j]
    i, j = i[linked], j[linked]
    ended = one[i] == other[j]
    return i, j, i[ended], j[ended]


class Pair:
    """Two tokenizers, with the bytes of all their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.encoder = Encoder(definition)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any("▁" in n.lstrip("▁") for n in names)
        self.words = WordTable(lambda words: pa.array(self.model.encode(words.to_pylist(), num_threads=1), pa.list_(pa.int32())))
        self.pieces = [
            pa.array(byte_pieces(definition), pa.large_binary()),
            pa.array([bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], pa.large_binary()),
        ]
        self.lengths = [np.diff(np.frombuffer(p.buffers()[1], np.int64)[: len(p) + 1]) for p in self.pieces]
        self.labels = pa.array([f"{n}{mark}" for mark in ",|;" for n in range(self.most)], pa.large_string())

    @property
    def most(self) -> int:
        return max(map(len, self.pieces))

    def tokens(self, batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers all ids of the batch, and how many each document has."""
        ids = self.encoder.encode(batch)
        counts, ids = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), ids.flatten().to_numpy()
        data = self._bytes(0, ids)
        ends = np.cumsum(np.bincount(np.repeat(np.arange(len(counts)), counts), self.lengths[0][ids], len(counts)).astype(np.int64))
        texts = [str(data[a:b], "utf-8") for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist())]
        found = self.words.ids_of_rows(pa.array([self._parts(t[1:]) for t in texts], pa.list_(pa.string())))
        other_counts, other = found.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), found.flatten().to_numpy()
        other_data = self._bytes(1, other)
        other_ends = np.cumsum(np.bincount(np.repeat(np.arange(len(counts)), other_counts), self.lengths[1][other], len(counts)).astype(np.int64))
        same = np.array([
            b - a > 1 and data[a:b] == other_data[c:d]
            for a, b, c, d in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), np.append(0, other_ends[:-1]).tolist(), other_ends.tolist())
        ])
        return [(x[np.repeat(same, n)], np.where(same, n, 0)) for x, n in ((ids, counts), (other, other_counts))]

    def _parts(self, text: str) -> list[str]:
        """What can be encoded apart: words between single spaces, if no piece goes on after a word's end; else the whole text."""
        parts = text.split(" ")
        return parts if self.by_word and "" not in parts else [text]

    def _bytes(self, which: int, ids: np.ndarray) -> memoryview:
        return memoryview(self.pieces[which].take(pa.array(ids)).buffers()[2] or b"")

    def align(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        """The groups and links of every row, and the batch's distinct linked pairs."""
        (one, n_one), (other, n_other) = self.tokens(batch)
        rows = len(n_one)
        i, j, last_i, last_j = overlaps(np.cumsum(self.lengths[0][one]), np.cumsum(self.lengths[1][other])) if len(one) else [np.zeros(0, np.int64)] * 4
        owner = np.repeat(np.arange(rows), n_one)

        # Each group lists its ids of both sides, so an id's place follows from what the groups before it hold.
        size_i, size_j = np.diff(last_i, prepend=-1), np.diff(last_j, prepend=-1)
        label = np.zeros(len(one) + len(other), np.int64)
        label[np.arange(len(one)) + np.repeat(last_j + 1 - size_j, size_i)] = one
        label[np.arange(len(other)) + np.repeat(last_i + 1, size_j)] = other
        label[last_i + last_j + 1 - size_j] += self.most
        label[last_i + last_j + 1] += 2 * self.most
        text = self.labels.take(pa.array(label))
        bytes_to = np.append(0, np.cumsum(self._label_bytes[label]))[np.append(0, np.cumsum(n_one + n_other))]
        data = memoryview(text.buffers()[2] or b"")
        groups = [str(data[a : max(a, b - 1)], "ascii") for a, b in zip(bytes_to[:-1].tolist(), bytes_to[1:].tolist())]

        pair = (one[i].astype(np.int64) << ID_BITS) | other[j]
        distinct, number = np.unique(pair, return_inverse=True)
        links, times = np.unique(owner[i] * max(len(distinct), 1) + number, return_counts=True)
        of, number = np.divmod(links, max(len(distinct), 1))
        bounds = pa.array(np.searchsorted(of, np.arange(rows + 1)), pa.int32())
        once = pa.array(np.where(np.arange(rows + 1) > 0, len(distinct), 0), pa.int32())
        counted = lambda x: pa.array(np.bincount(owner[x], minlength=rows).astype(np.int64))
        return {
            "n_a": pa.array(n_one), "n_b": pa.array(n_other), "n_groups": counted(last_i), "n_links": counted(i), "groups": pa.array(groups, pa.string()),
            "links": pa.ListArray.from_arrays(bounds, pa.array(number, pa.int32())),
            "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32())),
            "pairs": pa.ListArray.from_arrays(once, pa.array(distinct)),
            "documents": pa.ListArray.from_arrays(once, pa.array(np.bincount(number, minlength=len(distinct)).astype(np.int64))),
        }

    @property
    def _label_bytes(self) -> np.ndarray:
        return np.diff(np.frombuffer(self.labels.buffers()[1], np.int64)[: len(self.labels) + 1])


@lru_cache(maxsize=1)
def _pair(definition: str, model: bytes) -> Pair:
    return Pair(definition, model)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
LINKS = "links array<int>, times array<int>, pairs array<long>, documents array<long>"


def align(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """(doc_id, batch, n_a, n_b, n_groups, n_links, groups, links, times, pairs, documents) for every row.

    ``groups`` lists the ids of each group as ``a1,a2|b1``, groups joined by
    semicolons. The first row of a ``batch`` has the batch's distinct linked
    ``pairs`` (the first id above the low 32 bits) and the number of its
    documents with each; ``links`` are places in that list, ``times`` how often
    the row has them.
    """
    definition = without_special_tokens(read_definition(tokenizer_path))
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((definition, file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = _pair(*shared.value), TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, BATCH_BYTES):
            columns = {"doc_id": batch["doc_id"], "batch": pa.array(np.full(batch.num_rows, number))} | tokenizers.align(batch)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
            number += 1

    fields = T.StructType([docs.schema["doc_id"]]).add("batch", "long")
    for name in COUNTS:
        fields.add(name, "long")
    fields.add("groups", "string")
    spaced = docs.select("doc_id", F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))
    return split_words(spaced, []).mapInArrow(aligned, T.StructType(fields.fields + T._parse_datatype_string(LINKS).fields))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): in how many documents each pair is linked, and whether no pair of its first id has more."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "documents")).alias("p")).groupBy("p.pairs").agg(F.sum("p.documents").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pairs", ID_BITS)))
    return counts.select(F.col("pairs").alias("pair"), "n", (F.col("n") == most).alias("best"))


def with_link_totals(aligned: DataFrame) -> DataFrame:
    """``aligned``, a written table, with ``n_best`` and ``count_sum`` in place of its lists.

    ``n_best`` counts the links whose pair no other pair of the same first id
    exceeds in the corpus; ``count_sum`` adds up the counts of all links.
    """
    counts = written(link_counts(aligned), "link-counts")
    asked = aligned.select(F.col("batch").alias("of"), F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(counts, "pair").select("of", "place", "n", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("batch", "links", "times", "pairs", "documents")]

    def totals(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows, place = rows.combine_chunks(), answers["place"].to_numpy()
        n, best = np.zeros((2, len(place)), np.int64)
        n[place], best[place] = answers["n"].to_numpy(), answers["best"].to_numpy()
        link, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("links", "times"))
        ends = np.append(0, np.cumsum(rows["links"].combine_chunks().value_lengths().to_numpy()))
        sums = {name: np.diff(np.append(0, np.cumsum(times * values[link]))[ends]) for name, values in (("n_best", best), ("count_sum", n))}
        return pa.table({f.name: rows[f.name] for f in kept} | sums)

    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return aligned.groupBy("batch").cogroup(answers.groupBy("of")).applyInArrow(totals, schema)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document, with a digest of the groups."""
    aligned = align(documents(spark, tables_dir), tokenizer_file(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    totals = with_link_totals(written(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned-tokens"))
    return totals.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
