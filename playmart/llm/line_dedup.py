"""Removing repeated and slightly changed lines across documents.

Every line gets a MinHash signature of its four-character shingles in one pass
over the corpus. Signatures are cut into bands; lines that agree in a band are
candidates, and the true Jaccard similarity of their shingles is computed from
the texts. Lines at 0.8 or more are linked, and a distributed union-find follows
the links. Of each component the first line stays (least ``doc_id``, then
position). One changed character in the middle of a line links from 39
characters on.

Equal lines are reduced to one before any comparison, so a line that a third of
the corpus shares is one candidate. White space at the ends, its amount, and
case are ignored. Lines without words always stay, and lines shorter than four
characters match only equal ones. With 10 bands of 7 values, a pair at similarity
0.8 is a candidate with a chance of 0.91, one at 0.85 with 0.98 and one at 0.9
with 0.998; fewer values would let many more unlike lines meet.

NULL texts stay NULL. Rows with the same ``doc_id`` and text count as one
document given twice, and are changed alike. Different texts are documents of
their own, also where they share an id or have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.blocks import pair_blocks, task_of
from playmart.llm.storage import documents, ids_repeat, release, small_batches, written
from playmart.llm.window_runs import document_key
from playmart.operators.components import component_labels

SHINGLE_CHARS = 4  # a power of two
BANDS = 10
BAND_VALUES = 7
SIMILARITY = 0.8
CHARS_AT_ONCE = 250_000
LINES_PER_BLOCK = 2000
ALL_PAIRS_UP_TO = 16
PAIR_BITS = 20
SHINGLES_AT_ONCE = 4_000_000
EMPTY = np.uint32(0xFFFFFFFF)
MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(line: str) -> str:
    """The line as it is compared."""
    return " ".join(line.split()).lower()


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every shingle of every line, and each one's line number."""
    chars = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.array([len(x) for x in lines], np.int64)
    starts = np.cumsum(lengths) - lengths
    counts = np.maximum(lengths - SHINGLE_CHARS + 1, 0)
    owner = np.repeat(np.arange(len(lines)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
    if not len(at):
        return np.zeros(0, np.uint64), owner
    rolled, span = chars, 1
    while span < SHINGLE_CHARS:
        rolled = rolled[:-span] * np.uint64(pow(int(MIX), span, 1 << 64)) + rolled[span:]
        span *= 2
    rolled ^= rolled >> np.uint64(29)
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    rolled ^= rolled >> np.uint64(32)
    return rolled[at], owner


def band_keys(lines: list[str]) -> np.ndarray:
    """One key for each line and band. Each shingle falls in one bin; a bin's least hash is a value.

    An empty bin takes the value of the next filled one, altered by the distance.
    """
    bins = BANDS * BAND_VALUES
    hashes, owner = shingle_hashes(lines)
    values = np.full(len(lines) * bins, EMPTY)
    place = ((hashes >> np.uint64(40)) * np.uint64(bins)) >> np.uint64(24)
    np.minimum.at(values, owner * bins + place.astype(np.int64), (hashes & np.uint64(0x7FFFFFFF)).astype(np.uint32))
    values = values.reshape(-1, bins)
    some = (values != EMPTY).any(axis=1)
    while (empty := (values == EMPTY) & some[:, None]).any():
        after = np.roll(values, -1, axis=1)
        values = np.where(empty & (after != EMPTY), (after + np.uint32(0x9E3779B1)) & np.uint32(0x7FFFFFFF), values)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for k in range(BAND_VALUES):
        keys = (keys ^ values[:, k::BAND_VALUES].astype(np.uint64)) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def signatures(lines: list[str]) -> pa.ListArray:
    """The band keys of every line; lines shorter than a shingle have none."""
    some = np.array([len(x) >= SHINGLE_CHARS for x in lines], bool)
    bounds = np.append(0, np.cumsum(BANDS * some))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(band_keys([x for x, long in zip(lines, some) if long]).reshape(-1)))


def line_signatures(docs: DataFrame) -> DataFrame:
    """(line, doc_id, pos, bands) for every line with a word; ``line`` is a 128-bit digest of its plain form.

    ``bands`` is NULL for repeats within a batch.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(rows: list[tuple], fresh: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), ids.take(pa.array([r[1] for r in rows], pa.int64())), pa.array([r[2] for r in rows], pa.int32()), signatures(fresh).take(pa.array([r[3] for r in rows], pa.int64()))],
                ["line", "doc_id", "pos", "bands"],
            )

        for batch in small_batches(batches, 16 << 20):
            ids, seen, rows, fresh, size = batch["doc_id"], set(), [], [], 0
            for row, text in enumerate(batch["text"]):
                for pos, line in enumerate((text.as_py() or "").split("\n")):
                    if not (line := plain(line)):
                        continue
                    digest = xxhash.xxh3_128_digest(line.encode())
                    number = None
                    if digest not in seen:
                        seen.add(digest)
                        number = len(fresh)
                        fresh.append(line)
                        size += len(line)
                    rows.append((digest, row, pos, number))
                    if size > CHARS_AT_ONCE:
                        yield pack(rows, fresh)
                        rows, fresh, size = [], [], 0
            if rows:
                yield pack(rows, fresh)

    schema = T.StructType([
        T.StructField("line", T.BinaryType()), docs.schema["doc_id"], T.StructField("pos", T.IntegerType()), T.StructField("bands", T.ArrayType(T.LongType())),
    ])
    return docs.select("doc_id", "text").mapInArrow(signed, schema)


def shingle_sets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all lines, sorted within each, and where each line's begin and end."""
    hashes, owner = shingle_hashes(lines)
    bounds = np.searchsorted(owner, np.arange(len(lines) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.append(0, np.cumsum(fresh))[bounds]


def similar_pairs(hashes: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """Which of the pairs of lines reach the similarity. Hashes that both lines of a pair have stand side by side once sorted."""
    sizes, alike = np.diff(bounds), np.zeros(len(left), bool)
    near = np.flatnonzero(np.minimum(sizes[left], sizes[right]) >= np.maximum(similarity * np.maximum(sizes[left], sizes[right]), 1))
    ends = np.cumsum(sizes[left[near]] + sizes[right[near]])
    at = 0
    while at < len(near):
        before = ends[at - 1] if at else 0
        to = max(at + 1, min(np.searchsorted(ends, before + SHINGLES_AT_ONCE), at + (1 << PAIR_BITS)))
        some = near[at:to]
        line, pair = np.concatenate([left[some], right[some]]), np.tile(np.arange(len(some)), 2)
        counts = sizes[line]
        places = np.arange(counts.sum()) + np.repeat(bounds[line] - (np.cumsum(counts) - counts), counts)
        keys = np.sort((np.repeat(pair, counts).astype(np.uint64) << np.uint64(64 - PAIR_BITS)) | (hashes[places] >> np.uint64(PAIR_BITS)))
        common = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(64 - PAIR_BITS)).astype(np.int64), minlength=len(some))
        alike[some] = common >= similarity * (sizes[left[some]] + sizes[right[some]] - common)
        at = to
    return alike


def similar_lines(lines: list[str], blocks: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between similar lines of a block. ``numbers`` are the lines of ``blocks``, which are sorted.

    Small blocks have all their pairs compared at once, each pair once however
    many blocks hold it. Larger ones are searched from line to line.
    """
    hashes, bounds = shingle_sets(lines)
    starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(blocks)))
    pairs = [np.zeros((0, 2), np.int64)]
    for size in range(2, ALL_PAIRS_UP_TO + 1):
        members = numbers[starts[sizes == size][:, None] + np.arange(size)]
        one, other = np.triu_indices(size, 1)
        pairs.append(np.column_stack([members[:, one].reshape(-1), members[:, other].reshape(-1)]))
    pairs = np.sort(np.concatenate(pairs), axis=1)
    left, right = np.divmod(np.unique(pairs[:, 0] * max(len(lines), 1) + pairs[:, 1]), max(len(lines), 1))
    alike = similar_pairs(hashes, bounds, left, right)
    links = [np.column_stack([left[alike], right[alike]])]
    for start, size in zip(starts[sizes > ALL_PAIRS_UP_TO].tolist(), sizes[sizes > ALL_PAIRS_UP_TO].tolist()):
        members = numbers[start : start + size]
        found = similar_sets([hashes[bounds[n] : bounds[n + 1]] for n in members], SIMILARITY)
        links.append(members[np.array(found, np.int64).reshape(-1, 2)])
    return tuple(np.concatenate(links).T)


def similar_sets(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links (i, j) that connect all lines whose shingle sets reach the similarity.

    Each line reached is compared with all lines not reached yet, so the work
    ends early when all are alike and no link is missed when they aren't.
    Sets hold the shingles' 64-bit hashes, sorted.
    """
    sizes = np.array([len(x) for x in sets])
    waiting = np.flatnonzero(sizes)
    links = []
    while len(waiting):
        reached, waiting = [int(waiting[-1])], waiting[:-1]
        while reached and len(waiting):
            one = reached.pop()
            least, most = np.minimum(sizes[waiting], sizes[one]), np.maximum(sizes[waiting], sizes[one])
            near = np.flatnonzero(least >= similarity * most)
            if not len(near):
                continue
            others = waiting[near]
            shingles = np.concatenate([sets[i] for i in others])
            place = np.minimum(np.searchsorted(sets[one], shingles), sizes[one] - 1)
            common = np.add.reduceat((sets[one][place] == shingles).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            alike = common >= similarity * (sizes[one] + sizes[others] - common)
            found = others[alike].tolist()
            links += [(one, other) for other in found]
            reached += found
            waiting = np.delete(waiting, near[alike])
    return links


def _verified(candidates: DataFrame, distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): links between the candidates (block, id, near) of a block that are similar enough.

    Blocks with the same ``near`` share a task, and a line's text goes once to
    every task that compares it.
    """
    tasks = candidates.groupBy(task_of("near", candidates.count()).alias("task"), "id").agg(F.collect_list("block").alias("blocks"))
    place = F.struct("task", "id", "blocks", F.col("first.pos").alias("pos"))
    places = written(tasks.join(distinct, "id").groupBy(F.col("first.doc_id").alias("of")).agg(F.collect_list(place).alias("places")), "line-places")
    texts = (
        docs.select("doc_id", "text").join(places, F.col("doc_id").eqNullSafe(F.col("of")))
        .select(F.split("text", "\n").alias("all"), F.explode("places").alias("place"))
        .select("place.task", "place.id", "place.blocks", F.get("all", F.col("place.pos")).alias("text"))
    )

    def compared(group: pa.Table) -> pa.Table:
        # Documents given twice bring their lines twice.
        ids, first = np.unique(group["id"].to_numpy(), return_index=True)
        group = group.take(pa.array(first)).combine_chunks()
        blocks = group["blocks"].combine_chunks()
        numbers = np.repeat(np.arange(len(ids)), blocks.value_lengths().to_numpy())
        blocks = blocks.flatten().to_numpy()
        order = np.argsort(blocks, kind="stable")
        left, right = similar_lines([plain(t or "") for t in group["text"].to_pylist()], blocks[order], numbers[order])
        return pa.table({"a": ids[left], "b": ids[right]})

    links = written(texts.groupBy("task").applyInArrow(compared, "a long, b long"), "line-links")
    release(places)
    return links


def _distinct_blocks(blocks: DataFrame) -> DataFrame:
    """(block, id, near) of ``blocks`` (block, part, id), without blocks that hold the same lines as another.

    Similar lines agree in most of their bands, and need comparing only once.
    Two sums of hashes stand for a block's lines. Blocks that overlap mostly have
    the same least line and so the same ``near``; those of a band that was split
    into parts differ in it.
    """
    total = lambda salt: F.sum(F.xxhash64("id", F.lit(salt)).cast("decimal(38,0)"))
    contents = blocks.groupBy("block").agg(total(1).alias("x"), total(2).alias("y"), F.xxhash64(F.min("id"), F.min("part")).alias("near"))
    return blocks.select("block", "id").join(contents.groupBy("x", "y").agg(F.min(F.struct("block", "near")).alias("one")).select("one.*"), "block")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(of, places), written: for each doc_id the positions of the lines to remove."""
    signed = written(line_signatures(docs), "line-signatures")
    place = F.struct("doc_id", "pos")
    first = signed.groupBy("line").agg(F.min(place).alias("first"), F.max("bands").alias("bands"), F.count(F.lit(1)).alias("n"))
    first = written(first.withColumn("id", F.monotonically_increasing_id()), "first-lines")
    # The signatures are the bulk of both tables, and not needed beyond the blocks.
    lines = written(signed.drop("bands"), "lines")
    release(signed)
    banded = first.select("id", F.explode("bands").alias("band"))
    blocks = pair_blocks(banded, "band", "id", LINES_PER_BLOCK)
    blocks = written(blocks.select(F.xxhash64("block").alias("block"), F.xxhash64("block.a", "block.b").alias("part"), "id"), "line-blocks")
    distinct = written(first.drop("bands"), "distinct-lines")
    release(first)
    candidates = written(_distinct_blocks(blocks), "line-candidates")
    release(blocks)
    links = _verified(candidates, distinct, docs)
    release(candidates)
    # The least place of a component is found among its lines, as ids don't follow places.
    components = written(component_labels(links, "a", "b", "component"), "line-components")
    known = distinct.join(components, F.col("id") == F.col("node"), "left")
    least = written(known.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("keep")), "kept-lines")
    kept = known.join(least, "component", "left").where("n > 1 OR keep != first").select("line", F.coalesce("keep", "first").alias("keep"))
    places = lines.join(kept, "line").where(place != F.col("keep")).groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("pos").alias("places"))
    places = written(places, "repeated-lines")
    release(lines, distinct, links, components, least)
    return places


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``n_lines``, ``n_removed`` and the ``text`` that is left."""
    name = F.struct("doc_id", document_key().alias("document")) if ids_repeat(docs) else F.col("doc_id")
    places = repeated_lines(docs.select(name.alias("doc_id"), "text"))
    joined = docs.select(F.struct("*").alias("row"), name.alias("name")).join(places, F.col("name").eqNullSafe(F.col("of")), "left")
    split = joined.select("row", F.split("row.text", "\n").alias("lines"), F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places"))
    return split.select(
        "row",
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.size("places").alias("n_removed"),
        F.when(F.size("places") == 0, F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("text"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier place in the corpus has."""
    return without_repeated_lines(documents(spark, tables_dir).select("doc_id", "text")).select("row.doc_id", "n_lines", "n_removed", "text")
