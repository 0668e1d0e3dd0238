"""Finding stretches of text that repeat one period, by recompression.

A run is a stretch of words in which words ``period`` apart are equal, that no
neighbouring word extends, and that holds at least four of its smallest periods
(and six words). Menus, boilerplate loops and stuck generators leave such runs.

The words of many documents form one sequence, with a mark of its own after each
document. Recompression shortens it in turns: *block compression* makes each
maximal repetition of a symbol one symbol, and *pair compression* splits the
symbols at random into left and right ones and makes each left-right pair one.
Equal stretches are shortened alike except near their ends, so the levels form
a run-length grammar that tells how far two places agree in a few steps a level.

A run of period ``q`` has at least ``3q`` places equal to the one ``q`` further
on, so one of them is a multiple of ``3q``. Trying these places for every ``q``
is a harmonic series. Where the words agree, the grammar gives the exact
extension to both sides, which is the run.

Documents are handled one by one, so nothing is shuffled. A NULL or empty text
has no words and no runs; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.storage import small_batches

PERIODS = 4
LEAST_WORDS = 6


@dataclass(frozen=True)
class Level:
    """A sequence of symbols and how the next level groups them.

    ``parent`` is the place of each symbol's group, ``first`` the first symbol
    of each group (and the end of the last). Groups of a block level repeat one
    symbol; others have one or two.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.first) - 2 - self.parent[::-1], len(self.symbols) - self.first[::-1], self.blocks)


def _grouped(symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    first = np.flatnonzero(starts)
    return Level(symbols, np.cumsum(starts) - 1, np.append(first, len(symbols)), blocks), first


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels over a sequence whose first and last symbols occur nowhere else."""
    levels, unused, sides = [], int(symbols.max()) + 1, np.random.default_rng(11)
    while len(symbols) > 1:
        starts = np.append(True, symbols[1:] != symbols[:-1])
        if not starts.all():
            level, first = _grouped(symbols, starts, True)
            length = np.diff(level.first)
            symbols = symbols[first]
            many = length > 1
            names, kinds = pd.factorize(symbols[many] * (length.max() + 1) + length[many])
            symbols[many] = unused + names
            unused += len(kinds)
            levels.append(level)
        left = ((symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(sides.integers(1 << 62) * 2 + 1)) >> np.uint64(63) == 1
        paired = left[:-1] & ~left[1:]
        if paired.any():
            level, first = _grouped(symbols, np.append(True, ~paired), False)
            places = np.flatnonzero(paired)
            names, kinds = pd.factorize(symbols[places] * unused + symbols[places + 1])
            symbols = symbols[first]
            symbols[level.parent[places]] = unused + names
            unused += len(kinds)
            levels.append(level)
    return levels


def common_extension(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many symbols from each place ``one`` on equal those from ``other`` on; the two places differ.

    The way leads up while the symbols agree, passing what is left of a group
    where only one of the places begins one, and down again from the first
    level at which they differ.
    """
    met, stopped = np.zeros(len(one), np.int64), []
    asked, a, b = np.arange(len(one)), one, other
    for level in levels:
        same = level.symbols[a] == level.symbols[b]
        stopped.append((asked[~same], a[~same], b[~same]))
        asked, a, b = asked[same], a[same], b[same]
        inside = (level.first[level.parent[a]] != a) | (level.first[level.parent[b]] != b)
        left_a, left_b = level.first[level.parent[a] + 1] - a, level.first[level.parent[b] + 1] - b
        step = np.where(inside, np.minimum(left_a, left_b) if level.blocks else 1, 0)
        a, b = a + step, b + step
        if level.blocks:
            apart = inside & (left_a != left_b)
            ended, stopped[-1] = stopped[-1], tuple(np.concatenate(x) for x in zip(stopped[-1], (asked[apart], a[apart], b[apart])))
            asked, a, b = asked[~apart], a[~apart], b[~apart]
        a, b = level.parent[a], level.parent[b]
    for level, below in zip(reversed(levels), [*reversed(levels[:-1]), None]):
        here = stopped.pop()
        asked, a, b = here if level is levels[-1] else (np.concatenate(x) for x in zip((asked, a, b), here))
        if below is None:
            met[asked] = a - one[asked]
            break
        length_a, length_b = below.first[a + 1] - below.first[a], below.first[b + 1] - below.first[b]
        a, b = below.first[a], below.first[b]
        step = np.where(below.symbols[a] == below.symbols[b], np.minimum(length_a, length_b) if below.blocks else 1, 0)
        a, b = a + step, b + step
    return met


def runs_of(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run, by start, then period.

    ``symbols`` are non-negative, and the first, the last and every mark between
    documents occur once. No document is longer than ``longest``.
    """
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // PERIODS + 1):
        step = (PERIODS - 1) * period
        found = np.flatnonzero(symbols[:-period:step] == symbols[period::step]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
    place, period = np.concatenate(places), np.concatenate(periods)
    if not len(place):
        return place, place, period
    levels, size = recompress(symbols), len(symbols)
    end = place + period + common_extension(levels, place, place + period)
    start = place + 1 - common_extension([level.mirrored() for level in levels], size - 1 - place, size - 1 - place - period)
    long_enough = end - start >= np.maximum(PERIODS * period, LEAST_WORDS)
    runs = pd.DataFrame({"start": start, "end": end, "period": period})[long_enough].groupby(["start", "end"], as_index=False)["period"].min()
    runs = runs.sort_values(["start", "period"])
    return runs["start"].to_numpy(), (runs["end"] - runs["start"]).to_numpy(), runs["period"].to_numpy()


def _of_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Of every text the number of words, the runs, and the text without the repetitions."""
    words = [(t.as_py() or "").encode().split() for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    table = pa.array([w for one in words for w in one], pa.binary()).dictionary_encode()
    begins = np.cumsum(lengths + 1) - lengths
    symbols = np.full(int((lengths + 1).sum()) + 1, -1)
    marks = np.append(0, np.cumsum(lengths + 1))
    symbols[marks] = len(table.dictionary) + np.arange(len(marks))
    symbols[symbols < 0] = table.indices.to_numpy()
    start, length, period = runs_of(symbols, int(lengths.max(initial=0)))
    owner = np.searchsorted(begins, start, "right") - 1
    dropped = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    dropped = np.cumsum(dropped) > 0
    kept = [b" ".join(w if not (gone := dropped[at : at + len(w)]).any() else [x for x, g in zip(w, gone) if not g]).decode() for at, w in zip(begins, words)]
    found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - begins[owner], length, period)], ["start", "length", "period"])
    bounds = np.searchsorted(owner, np.arange(len(words) + 1))
    return pa.array(lengths), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), pa.array(kept, pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row of ``docs``.

    ``runs`` has (start, length, period) in words, by start, then period. A word
    is left out of ``text`` if a run holds it after the run's first period; the
    others are joined by one space.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2 << 20):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *_of_batch(batch["text"])], ["doc_id", "n_words", "runs", "text"])

    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)), T.StructField("text", T.StringType())]
    return docs.select("doc_id", "text").mapInArrow(found, T.StructType([docs.schema["doc_id"], *fields]))


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's number of runs, its run with most periods, and digests of all runs and of the text left."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("periods"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    return find_runs(docs).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
