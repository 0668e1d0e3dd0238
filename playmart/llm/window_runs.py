"""Finding windows that occur more than once, without a row for every window.

Neighbouring windows mostly have the same minimiser, the least hash of the
short pieces inside them, and equal windows have equal minimisers. So a run of
windows around one minimiser is handled as a unit:

1. Every text is cut into runs; a run is stated by its minimiser, a hash of its
   contents, its place and its number of windows.
2. Runs whose minimiser occurs once hold no repeated window and end there.
3. Runs with equal contents are repeated whole, however many copies there are.
4. Where a minimiser has several different runs, one text of each goes to the
   minimiser's bucket, and the ``repeats`` function given compares windows.

A minimiser with very many different runs is split over blocks that bring each
two runs together, so no task's size follows a hot passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.blocks import pair_blocks, task_of
from playmart.llm.storage import release, small_batches, written

PLACE_BITS = 24
PLACES = np.uint64((1 << PLACE_BITS) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Units:
    """How a text is a sequence of units (bytes or words).

    ``read`` gives the bytes to compare, where each unit starts and ends in
    them (None: every byte is a unit), and a hash for the piece of ``piece``
    units at each place. ``repeats`` takes contents, their buckets, numbers of
    windows and numbers of copies, and gives (content, first window, windows)
    for each stretch of repeated windows.
    """

    window: int
    piece: int
    read: Callable[[str], tuple[bytes, np.ndarray | None, np.ndarray | None, np.ndarray]]
    repeats: Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def document_key() -> Column:
    """Tells documents apart also where ids are NULL or repeated; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def cut_runs(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, windows) of every run; a window has ``width`` pieces.

    The leftmost least piece is the minimiser. Places fill the low bits of what
    is compared, so very long texts are read in overlapping parts.
    """
    total = len(hashes) - width + 1
    if total < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = []
    for at in range(0, total, int(PLACES) - width):
        part = hashes[at : at + int(PLACES)]
        least = (part & ~PLACES) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: span - width], least[width - span :])
        places.append((least & PLACES).astype(np.int64)[: int(PLACES) - width] + at)
    place = np.concatenate(places)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return hashes[place[first]], first, np.diff(np.append(first, total))


def _contents(units: Units, read: tuple, first: np.ndarray, windows: np.ndarray) -> list[bytes]:
    data, starts, ends, _ = read
    last = first + windows + units.window - 2
    begins, stops = (first, last + 1) if starts is None else (starts[first], ends[last])
    return [data[a:b] for a, b in zip(begins.tolist(), stops.tolist())]


def _runs(docs: DataFrame, units: Units) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = [], [], [], [], []
            for doc, text in zip(batch["doc"].to_numpy(), batch["text"]):
                read = units.read(text.as_py())
                minimiser, first, windows = cut_runs(read[3], units.window - units.piece + 1)
                if len(first):
                    run = b"".join([xxhash.xxh3_64_digest(x) for x in _contents(units, read, first, windows)])
                    for column, values in zip(columns, (minimiser.view(np.int64), np.frombuffer(run, np.int64), np.full(len(first), doc), first, windows)):
                        column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["minimiser", "run", "doc", "first", "windows"])

    return docs.mapInArrow(cut, "minimiser long, run long, doc long, first long, windows long")


def _joined(runs: str) -> Column:
    """The runs in order, with those that touch joined; a copied document is left with one stretch."""
    kind = "array<struct<first:bigint,windows:bigint>>"

    def add(done: Column, run: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        end = F.greatest(last.first + last.windows, run.first + run.windows)
        longer = F.struct(last.first.alias("first"), (end - last.first).alias("windows"))
        touches = F.coalesce(last.first + last.windows >= run.first, F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(run))).cast(kind)

    return F.aggregate(F.array_sort(runs), F.array().cast(kind), add)


def repeated_stretches(docs: DataFrame, units: Units) -> DataFrame:
    """(of, stretches), written: for each document's key the stretches (first, windows) of repeated windows."""
    keyed = docs.select(document_key().alias("doc"), "text").where("text IS NOT NULL")
    runs = written(_runs(keyed, units), "window-runs")
    shared = runs.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n"), (F.min("run") != F.max("run")).alias("differ")).where("n > 1")
    shared = written(shared, "shared-minimisers")
    alive = written(runs.join(shared, "minimiser").drop("n"), "shared-window-runs")
    release(runs, shared)
    distinct = alive.groupBy("minimiser", "run").agg(
        F.count(F.lit(1)).alias("copies"), F.max("differ").alias("differ"), F.min(F.struct("doc", "first", "windows")).alias("at")
    )
    whole = alive.join(distinct.where("copies > 1").select("minimiser", "run"), ["minimiser", "run"]).select("doc", "first", "windows")

    asked = distinct.where("differ").groupBy(F.col("at.doc").alias("of")).agg(
        F.collect_list(F.struct("minimiser", "run", "copies", "at.first", "at.windows")).alias("asked")
    )

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["asked"].flatten()
            contents = []
            for text, wanted in zip(batch["text"], batch["asked"]):
                wanted = wanted.as_py()
                places = np.array([(w["first"], w["windows"]) for w in wanted])
                contents += _contents(units, units.read(text.as_py()), places[:, 0], places[:, 1])
            docs_of = np.repeat(batch["doc"].to_numpy(), batch["asked"].value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([*flat.flatten(), pa.array(docs_of), pa.array(contents, pa.binary())], ["minimiser", "run", "copies", "first", "windows", "doc", "content"])

    asked = written(asked, "asked-window-runs")
    texts = keyed.join(asked, F.col("doc") == F.col("of")).select("doc", "text", "asked").mapInArrow(
        fetched, "minimiser long, run long, copies long, first long, windows long, doc long, content binary"
    )
    texts = written(texts.dropDuplicates(["minimiser", "run"]), "window-run-texts")
    release(asked)

    def compared(group: pa.Table) -> pa.Table:
        of, first, windows = units.repeats(*(group["content"].to_pylist(), *(group[c].to_numpy() for c in ("block", "windows", "copies"))))
        return pa.table({"doc": group["doc"].take(pa.array(of)), "first": pa.array(first + group["first"].to_numpy()[of]), "windows": pa.array(windows)})

    blocks = pair_blocks(texts, "minimiser", "run").withColumn("block", F.xxhash64("block"))
    partly = (
        blocks.withColumn("task", task_of("block", texts.count()))
        .select("task", "block", "doc", "first", "windows", "copies", "content")
        .groupBy("task").applyInArrow(compared, "doc long, first long, windows long")
    )
    found = whole.union(partly).groupBy(F.col("doc").alias("of")).agg(F.collect_set(F.struct("first", "windows")).alias("runs"))
    stretches = written(found.select("of", _joined("runs").alias("stretches")), "repeated-stretches")
    release(alive, texts)
    return stretches


def covered(stretches: list[dict] | None, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of units inside the repeated windows."""
    if not stretches:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.zeros(length + 1, np.int64)
    first = np.array([s["first"] for s in stretches])
    np.add.at(edges, first, 1)
    np.add.at(edges, first + np.array([s["windows"] for s in stretches]) + window - 1, -1)
    inside = np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8)])
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)
