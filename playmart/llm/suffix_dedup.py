"""Removing byte strings that occur more than once, by a depth-limited radix sort of suffixes.

A 200-byte string that starts at two places is repeated, and every byte in it
is removed. Suffixes need to be ordered only through their first 200 bytes, and
groups that are equal so far are exactly the repeated strings. The sort goes by
most significant digits: the first digit of a suffix is the minimiser of its
first 200 bytes, which neighbouring suffixes share, so they reach the digit's
bucket as one piece of text. Within the bucket, passes over digits of 50 bytes
split the groups further, and a suffix alone in its group leaves the sort. A
50-byte digit is stood for by a 64-bit hash, as only equality matters.

Strings are judged on the input, so all copies go, the first included, and none
crosses a document's end. A NULL text has no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.storage import documents, small_batches
from playmart.llm.window_runs import MIX, Units, covered, document_key, mixed, repeated_stretches

WINDOW_BYTES = 200
PIECE_BYTES = 16
DIGIT_BYTES = 50


def _words_at_every_byte(data: bytes) -> np.ndarray:
    """The eight bytes from each place on, as a number; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def read_bytes(text: str) -> tuple[bytes, None, None, np.ndarray]:
    data = text.encode()
    if len(data) < PIECE_BYTES:
        return data, None, None, np.zeros(0, np.uint64)
    eight = _words_at_every_byte(data)
    pieces = len(data) - PIECE_BYTES + 1
    return data, None, None, mixed(mixed(eight[:pieces]) * MIX + eight[8 : 8 + pieces])


def _digits(data: bytes) -> np.ndarray:
    """A hash of the 50 bytes from each place on."""
    eight = _words_at_every_byte(data)
    size = max(len(data) - DIGIT_BYTES + 1, 0)
    total = np.zeros(size, np.uint64)
    for at in (*range(0, DIGIT_BYTES - 8, 8), DIGIT_BYTES - 8):
        total = mixed(total * MIX + eight[at : at + size])
    return total


def repeated_suffixes(contents: list[bytes], buckets: np.ndarray, windows: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes equal to another one through 200 bytes, by passes from the most significant digit on."""
    digits = _digits(b"".join(contents))
    begins = np.cumsum([0, *map(len, contents)])[:-1]
    of = np.repeat(np.arange(len(contents)), windows)
    first = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    group = buckets[of].view(np.uint64)
    for depth in range(0, WINDOW_BYTES, DIGIT_BYTES):
        group = mixed(group * MIX + digits[begins[of] + first + depth])
        order = np.argsort(group)
        ordered = group[order]
        same = ordered[1:] == ordered[:-1]
        alive = order[np.append(same, False) | np.append(False, same)]
        of, first, group = of[alive], first[alive], group[alive]
    single = copies[of] == 1
    of, first = of[single], first[single]
    order = np.lexsort((first, of))
    of, first = of[order], first[order]
    if not len(of):
        return of, first, first
    start = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (first[1:] != first[:-1] + 1)]))
    return of[start], first[start], np.diff(np.append(start, len(of)))


BYTE_UNITS = Units(WINDOW_BYTES, PIECE_BYTES, read_bytes, repeated_suffixes)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` are the bytes left, ``n_spans`` the stretches removed."""
    stretches = repeated_stretches(docs, BYTE_UNITS)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16 << 20):
            rows = []
            for text, found in zip(batch["text"], batch["stretches"]):
                data = (text.as_py() or "").encode()
                starts, ends = covered(found.as_py(), WINDOW_BYTES, len(data))
                kept = b"".join([data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])])
                rows.append((len(data), len(data) - len(kept), len(starts), kept))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select("doc_id", "text", document_key().alias("doc")).join(stretches, F.col("doc") == F.col("of"), "left")
    counts = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    return joined.select("doc_id", "text", "stretches").mapInArrow(removed, T.StructType([docs.schema["doc_id"], *counts, T.StructField("kept", T.BinaryType())]))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts of every document before and after, and a digest of the bytes left."""
    return remove_repeated_strings(documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
