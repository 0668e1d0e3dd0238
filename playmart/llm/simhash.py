"""Near-duplicate documents by SimHash and a self-join of binary tries.

A fingerprint has 64 bits; each is the majority vote of the hashes of the
text's four-word shingles. Fingerprints that differ in at most four bits are
linked, and links are followed through any number of documents.

The join walks pairs of trie nodes from the root, adds up the bits in which
their paths differ, and drops a pair once that exceeds its budget. With ``k``
bits allowed, the fingerprint is read as ``k + 1`` segments, starting at each
in turn. For any two fingerprints within ``k`` bits there is a start from which
the first ``j`` segments never hold more than ``j - 1`` differing bits, so this
small budget finds all of them, and the first segment is always equal: its top
bits say which task holds a part of the trie.

Equal fingerprints are one leaf however many documents share them. Within a
task, pairs of nodes whose leaves are already linked are dropped, so a large
group of near copies costs no more than its links, and only links that join two
components are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.blocks import link, pair_blocks
from playmart.llm.storage import documents, ids_repeat, small_batches, written
from playmart.llm.window_runs import document_key
from playmart.operators.components import component_labels

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LEAVES_PER_TASK = 5000
PAIRS_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces[: len(words) - shingle_words] + 1).tolist()]
    ends = [*spaces[shingle_words - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)]), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        votes += np.unpackbits(hashes[at : at + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row, the fingerprint as a signed 64-bit number."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(made, T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def _budgets(segments: list[int]) -> np.ndarray:
    """Bits that may differ in the first d bits, for d from 0 to 64."""
    return np.array([0, *(j for j, bits in enumerate(segments) for _ in range(bits))])


def trie_links(values: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """For sorted distinct ``values``, the least index of each one's component.

    A node is a range of the sorted values; ``walk`` holds pairs of nodes as
    columns (from, to, from, to, differing bits) at one depth.
    """
    labels = np.arange(len(values))
    todo = [(0, np.array([[0, len(values), 0, len(values), 0]]))]
    while todo:
        depth, walk = todo.pop()
        if len(walk) > PAIRS_AT_ONCE:
            todo += [(depth, walk[PAIRS_AT_ONCE:]), (depth, walk[:PAIRS_AT_ONCE])]
            continue
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        a, a_end, b, b_end, bits = walk.T
        linked = (labels[a] == labels[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        walk = walk[~linked]
        a, a_end, b, b_end, bits = walk.T
        leaves = (a_end - a == 1) & (b_end - b == 1)
        near = leaves & (np.bitwise_count(values[a] ^ values[b]) <= budgets[-1])
        if near.any():
            labels = link(labels, a[near], b[near])
        a, a_end, b, b_end, bits = walk[~leaves].T
        if not len(a):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1))]).astype(np.int64)
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        below = np.concatenate([
            np.column_stack(x) for x in (
                (a, a_mid, b_mid, b_end, bits + 1),
                (a_mid, a_end, b, b_mid, np.where(a == b, 65, bits + 1)),
                (a_mid, a_end, b_mid, b_end, bits),
                (a, a_mid, b, b_mid, bits),
            )
        ])
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= budgets[depth + 1])]
        if len(below):
            todo.append((depth + 1, below))
    return labels


def near_links(distinct: DataFrame, count: int, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all of the distinct fingerprints within ``max_bits`` of each other."""
    sizes = [64 // (max_bits + 1) + (j < 64 % (max_bits + 1)) for j in range(max_bits + 1)]
    top = min(min(sizes), max(1, math.ceil(math.log2(max(count, 1) / LEAVES_PER_TASK + 1))))
    starts = [sum(sizes[:j]) for j in range(len(sizes))]
    turned = [
        F.struct(F.lit(j).alias("turn"), (F.shiftleft("fingerprint", at).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - at)) if at else F.col("fingerprint")).alias("value"))
        for j, at in enumerate(starts)
    ]
    leaves = distinct.select(F.explode(F.array(*turned)).alias("t")).select(
        F.struct("t.turn", F.shiftrightunsigned("t.value", 64 - top).alias("node")).alias("node"), "t.value"
    )

    def linked(group: pa.Table) -> pa.Table:
        turn = group["block"][0].as_py()["node"]["turn"]
        values = np.unique(group["value"].to_numpy().view(np.uint64))
        labels = trie_links(values, _budgets(sizes[turn:] + sizes[:turn]))
        joined = np.flatnonzero(labels != np.arange(len(labels)))
        back = np.uint64(starts[turn])
        straight = (values >> back) | (values << (np.uint64(64) - back)) if back else values
        return pa.table({"a": straight[joined].view(np.int64), "b": straight[labels[joined]].view(np.int64)})

    return pair_blocks(leaves, "node", "value").groupBy("block").applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links lead to, the document's
    own included. Texts without words (NULL or empty) have fingerprint zero
    and are linked like any other. A NULL ``doc_id`` is never a component's
    name unless no other is there.
    """
    printed = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    found = component_labels(near_links(distinct, distinct.count(), max_bits), "a", "b", "component")
    named = distinct.join(found, distinct.fingerprint == found.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = written(named, "fingerprint-components")
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return printed.join(named.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_representatives(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every group of near copies, with its columns unchanged: the one with the least ``doc_id``.

    Rows equal in id and text are one document. Different texts are documents
    of their own, also where they share an id or have none.
    """
    name = F.col("doc_id")
    if ids_repeat(docs):
        docs = written(docs.dropDuplicates(["doc_id", "text"]), "distinct-documents")
        name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", document_key().alias("document"))
    others = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle_words, max_bits).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    dropped = written(others.select(F.col("doc_id").alias("of")), "near-copies")
    # The input's columns travel as one struct, so that none can clash with the names used here.
    rows = docs.select(F.struct("*").alias("row"), name.alias("name"))
    return rows.join(dropped, F.col("name").eqNullSafe(F.col("of")), "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    return near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
