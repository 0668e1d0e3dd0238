"""Byte-level BPE by recursive queries: encoding texts to token ids, and decoding ids.

Spark splits the texts into words and deals them out. In each partition an
in-process DuckDB holds the merge table, which gives the id that two
neighbouring ids merge into. A recursive query starts from the bytes of every
distinct word. In each step the rows of (token, position) join the merge table,
and every word contracts its leftmost pair of least rank, until no pair is left
to merge. An ordered aggregation puts the pieces of a document's ids together
again when decoding.

Words over 100 bytes have a query of their own that contracts all equal pairs of
a word in one step, or a long run of one letter would take as many steps as it
has letters. Where a merged token may take part in an earlier merge, it
contracts one pair at a time as well, so both give the same ids.

A NULL or empty text has no ids. Rows are handled one by one, so repeated rows
and NULL ids keep their place; other columns are left out.
"""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playmart.llm.bpe import split_words
from playmart.llm.storage import documents, small_batches
from playmart.llm.word_table import WordTable, filled

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LONG_WORD = 100
WORDS_AT_ONCE = 50_000

CONTRACT_WORDS = """
WITH RECURSIVE words(step, word, ids) AS (
    SELECT 0, word, ids FROM starts
    UNION ALL
    SELECT step + 1, word, ids[:place - 1] || [merged] || ids[place + 2:]
    FROM words JOIN (
        SELECT word, min(merged::BIGINT << 32 | position) AS least, (least & 4294967295)::INT AS place, (least >> 32)::INT AS merged
        FROM (
            SELECT word, unnest(ids[:-2]) AS one, unnest(ids[2:]) AS next, generate_subscripts(ids[2:], 1) AS position FROM words
        ) JOIN merges USING (one, next)
        GROUP BY word
    ) USING (word)
)
SELECT word, arg_max(ids, step) AS ids FROM words GROUP BY word ORDER BY word
"""

CONTRACT_LONG_WORDS = """
WITH RECURSIVE words(word, ids) USING KEY (word) AS (
    SELECT word, ids FROM starts
    UNION
    SELECT word, list(CASE WHEN taken THEN merged ELSE one END ORDER BY position) FILTER (NOT gone)
    FROM (
        SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY position) AS gone
        FROM (
            SELECT *, coalesce(merged = least AND (position - other) % 2 = 1 AND (position = first OR NOT alone), false) AS taken
            FROM (
                SELECT *,
                    max(CASE WHEN merged = least THEN 0 ELSE position END) OVER (PARTITION BY word ORDER BY position) AS other,
                    min(CASE WHEN merged = least THEN position END) OVER (PARTITION BY word) AS first
                FROM (
                    SELECT pairs.*, merged, alone, min(merged) OVER (PARTITION BY word) AS least
                    FROM (
                        SELECT word, unnest(ids) AS one, unnest(ids[2:]) AS next, generate_subscripts(ids, 1) AS position FROM words
                    ) pairs LEFT JOIN merges USING (one, next)
                )
                WHERE least IS NOT NULL
            )
        )
    )
    GROUP BY word
)
SELECT word, ids FROM words ORDER BY word
"""

JOIN_PIECES = """
SELECT document, unhex(string_agg(piece, '' ORDER BY position)) AS data
FROM (SELECT document, unnest(ids) AS id, generate_subscripts(ids, 1) AS position FROM encoded) JOIN pieces USING (id)
GROUP BY document ORDER BY document
"""


def vocabulary_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """The id of every token, which is also its rank, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """(one, next, merged, alone) for every two tokens that make up a third.

    ``alone`` marks merged tokens that are part of a token of lower rank: after
    such a merge the next one may be next to it rather than at an equal pair.
    """
    merges, alone = [], set()
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            one, after = ranks.get(token[:cut]), ranks.get(token[cut:])
            alone.update(part for part in (one, after) if part is not None and part > rank)
            if one is not None and after is not None:
                merges.append((one, after, rank))
    one, after, merged = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table({"one": one, "next": after, "merged": merged, "alone": np.isin(merged, list(alone))})


class Coder:
    """A DuckDB of one task, with the merge table and the pieces of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self.tokens, self.ids = pa.array(list(ranks), pa.binary()), np.array(list(ranks.values()), np.int32)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB", "temp_directory": tempfile.mkdtemp(prefix="run-")})
        self.words = WordTable(self.encode_words)
        pieces = pa.table({"id": self.ids, "piece": [token.hex() for token in ranks]})
        for name, table in (("merges", merges), ("pieces", pieces)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def _ask(self, query: str, name: str, table: pa.Table) -> pa.Table:
        self.db.register(name, table)
        return self.db.sql(query).to_arrow_table()

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of every word. A word that is a token as it stands needs no merges."""
        data = words.cast(pa.binary())
        known = pc.index_in(data, value_set=self.tokens)
        size = pc.binary_length(data).to_numpy(zero_copy_only=False)
        open_ = known.is_null().to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(~open_)
        numbers, found = [whole], [pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1), pa.int32()), pa.array(self.ids[known.drop_null().to_numpy()]))]
        for query, chosen in ((CONTRACT_WORDS, open_ & (size <= LONG_WORD)), (CONTRACT_LONG_WORDS, open_ & (size > LONG_WORD))):
            chosen = np.flatnonzero(chosen)
            for at in range(0, len(chosen), WORDS_AT_ONCE):
                some = chosen[at : at + WORDS_AT_ONCE]
                letters = self.byte_ids[np.frombuffer(b"".join(data.take(pa.array(some)).to_pylist()), np.uint8)]
                starts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size[some])), pa.int32()), pa.array(letters))
                numbers.append(some)
                found += self._ask(query, "starts", pa.table({"word": np.arange(len(some)), "ids": starts}))["ids"].chunks
        return pa.concat_arrays([f.cast(pa.list_(pa.int32())) for f in found]).take(pa.array(np.argsort(np.concatenate(numbers))))

    def encode(self, batch: pa.RecordBatch) -> pa.ListArray:
        """The ids of every row of (words, text); rows without words have their text split here."""
        return self.words.ids_of_rows(filled(batch["words"], lambda row: WORDS.findall(batch["text"][row].as_py())))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of every row's ids."""
        found = self._ask(JOIN_PIECES, "encoded", pa.table({"document": np.arange(len(ids)), "ids": ids}))
        data = np.full(len(ids), b"", object)
        data[found["document"].to_numpy()] = found["data"].to_pylist()
        return pa.array(data, pa.binary())


IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))
DATA = T.StructField("data", T.BinaryType())
DIGESTS = ("n_tokens", "ids_sha256", "decoded_sha256")


def _coders(spark: SparkSession, path: str):
    """Makes a task's coder. The vocabulary is of fixed size, so every task gets it whole."""
    ranks = read_ranks(path)
    shared = spark.sparkContext.broadcast((ranks, merge_table(ranks)))
    return lambda: Coder(*shared.value)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``; text that looks like a special token is plain text."""
    coder = _coders(docs.sparkSession, path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = coder()
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], mine.encode(batch)], ["doc_id", "ids"])

    return split_words(docs, []).mapInArrow(encoded, T.StructType([docs.schema["doc_id"], IDS]))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, data) for every row of (doc_id, ids); ``data`` are the bytes that the ids stand for."""
    coder = _coders(encoded.sparkSession, path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = coder()
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, mine.decode(batch["ids"])], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, T.StructType([encoded.schema["doc_id"], IDS, DATA]))


def encoded_digests(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): ids are hashed as decimals joined by commas, and decoded in the same task."""
    coder = _coders(docs.sparkSession, path)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = coder()
        for batch in small_batches(batches):
            ids = mine.encode(batch)
            joined = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
            hashes = [pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in column], pa.string()) for column in (joined, mine.decode(ids))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids.value_lengths().cast(pa.int64()), *hashes], ["doc_id", *DIGESTS])

    fields = [T.StructField(DIGESTS[0], T.LongType()), *(T.StructField(name, T.StringType()) for name in DIGESTS[1:])]
    return split_words(docs, []).mapInArrow(digested, T.StructType([docs.schema["doc_id"], *fields]))


def multilingual_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document in a vocabulary for many languages, with digests of its ids and of what they decode to."""
    return encoded_digests(documents(spark, tables_dir), vocabulary_file())
