"""Removing word passages that occur more than once, by super-k-mers.

A window is 35 consecutive words. Consecutive windows with the same minimiser
travel as one packed string, their words joined by spaces, to the minimiser's
bucket; sorting the bucket's windows counts them exactly. Words in any window
that occurs twice or more, in one document or in several, are removed. Windows
are judged on the input, so all copies go, the first included.

A NULL text has no words. Texts shorter than a window stay whole.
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

WINDOW_WORDS = 35
PIECE_WORDS = 3


def read_words(text: str) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words joined by spaces, their bounds, and a hash of the three words at each place.

    A word is hashed by its length and first eight bytes: equal words agree,
    which is all that a minimiser needs.
    """
    data = b" ".join(text.encode().split())
    if not data:
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    padded = data + bytes(8)
    heads = np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
    length = (ends - starts).astype(np.uint64)
    heads = heads << (np.uint64(8) * (np.uint64(8) - np.minimum(length, np.uint64(8))))
    words = mixed(heads + length * MIX)
    last = len(words) - PIECE_WORDS + 1
    return data, starts, ends, mixed(mixed(words[: max(last, 0)] + words[1 : last + 1]) * MIX + words[2 : last + 2]) if last > 0 else words[:0]


def repeated_in_bucket(contents: list[bytes], buckets: np.ndarray, windows: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single windows that occur twice or more, found by sorting all windows of the packed strings."""
    rows = []
    for number, (content, bucket, n) in enumerate(zip(contents, buckets.tolist(), windows.tolist())):
        spaces = np.flatnonzero(np.frombuffer(content, np.uint8) == 32).tolist()
        starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(content)]
        rows += [(bucket, content[starts[w] : ends[w + WINDOW_WORDS - 1]], number, w) for w in range(n)]
    rows.sort()
    found = []
    for i, row in enumerate(rows):
        if copies[row[2]] == 1 and ((i and rows[i - 1][:2] == row[:2]) or (i + 1 < len(rows) and rows[i + 1][:2] == row[:2])):
            found.append(row[2:])
    of, first = np.array(found, np.int64).reshape(-1, 2).T
    return of, first, np.ones(len(of), np.int64)


WORD_UNITS = Units(WINDOW_WORDS, PIECE_WORDS, read_words, repeated_in_bucket)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row; the words left are joined by one space."""
    stretches = repeated_stretches(docs, WORD_UNITS)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16 << 20):
            n_words, n_removed, texts = [], [], []
            for text, found in zip(batch["text"], batch["stretches"]):
                words = (text.as_py() or "").encode().split()
                left, at = [], 0
                for a, b in zip(*(x.tolist() for x in covered(found.as_py(), WINDOW_WORDS, len(words)))):
                    left += words[at:a]
                    at = b
                left += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                texts.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    joined = docs.select("doc_id", "text", document_key().alias("doc")).join(stretches, F.col("doc") == F.col("of"), "left")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    return joined.select("doc_id", "text", "stretches").mapInArrow(removed, schema)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document before and after, and a digest of the words left."""
    return remove_repeated_passages(documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
