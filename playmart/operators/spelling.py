"""Joining texts that differ in a few characters, without comparing all pairs.

If two texts differ in at most ``k`` edits and one of them is cut into ``k + 1``
segments, at least one segment stands unchanged in the other, at most ``k``
places away from its own. So texts meet on (length, segment number, segment),
and only texts that meet are compared. That misses no pair, however short the
texts are or whichever characters differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a text of ``length``; the last segments take what is left over."""
    size, longer_from = F.floor(length / parts), F.lit(parts) - length % parts
    return size * number + F.greatest(F.lit(number) - longer_from, F.lit(0)), size + (F.lit(number) >= longer_from).cast("int")


def _key(length: Column, number: int, text: Column) -> Column:
    return F.xxhash64(length.cast("int"), F.lit(number), text)


def _own_segments(text: Column, parts: int) -> Column:
    cut = [(number, *_segment(F.length(text), number, parts)) for number in range(parts)]
    return F.array(*(_key(F.length(text), number, F.substr(text, (start + 1).cast("int"), size.cast("int"))) for number, start, size in cut))


def _segments_of_neighbours(text: Column, edits: int) -> Column:
    """Keys under which texts within ``edits`` of ``text`` may be listed."""

    def of_length(length: Column) -> Column:
        keys = []
        for number in range(edits + 1):
            start, size = _segment(length, number, edits + 1)
            for shift in range(-edits, edits + 1):
                at = start + shift
                inside = (length > 0) & (at >= 0) & (at + size <= F.length(text))
                keys.append(F.when(inside, _key(length, number, F.substr(text, (at + 1).cast("int"), size.cast("int")))))
        return F.array(*keys)

    lengths = F.sequence(F.length(text) - edits, F.length(text) + edits)
    return F.array_distinct(F.array_compact(F.flatten(F.transform(lengths, of_length))))


def close_texts(texts: DataFrame, others: DataFrame, edits: int = 2) -> DataFrame:
    """(text, other, distance) for all pairs at most ``edits`` insertions, deletions and replacements apart.

    Both tables have distinct, non-empty values in a column ``text``. A pair may
    come several times, once for each segment that it shares.
    """
    asked = texts.select("text", F.explode(_segments_of_neighbours(F.col("text"), edits)).alias("segment"))
    listed = others.select(F.col("text").alias("other"), F.explode(_own_segments(F.col("text"), edits + 1)).alias("segment"))
    compared = asked.join(listed, "segment").select("text", "other", F.levenshtein("text", "other", edits).alias("distance"))
    return compared.where("distance >= 0")
