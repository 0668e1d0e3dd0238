"""Byte-pair encoding through tables of distinct words, and decoding back.

Spark splits each text into the words that the tokenizer would merge pieces
in. The distinct words form a table that a process keeps between its batches; each
is encoded once, and the ids are joined back to the documents by the position of
the words. Decoding joins ids to pieces the same way: the vocabulary is a table
from id to bytes, and the joined bytes of a document are its text. Both work on
one batch at a time and shuffle nothing, so a lost task only repeats its batch.

The split pattern is the one of byte-level BPE tokenizers. Texts with a special
token or with characters newer than the JVM's Unicode tables are split by the
tokenizer itself, so the ids always equal its own.

A NULL text counts as empty and has no ids. Rows are handled one by one, so
repeated rows and NULL ids keep their place.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from playmart.llm.storage import documents, small_batches
from playmart.llm.word_table import WordTable, filled

WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)

WORDS_AT_ONCE = 10_000
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _special_tokens(definition: str) -> list[str]:
    return [t["content"] for t in json.loads(definition).get("added_tokens", [])]


def _split_by_tokenizer(tokenizer: Tokenizer, special: list[str], text: str) -> list[str]:
    """The words of one text, each special token as a word of its own."""
    words = []
    parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text) if special else [text]
    for part in parts:
        if part in special:
            words.append(part)
        elif part:
            words += [part[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(part)]
    return words


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """The ids of every word; a slice at a time, as the tokenizer's results are much larger than the ids."""
    parts = [pa.array([], pa.list_(pa.int32()))]
    for at in range(0, len(words), WORDS_AT_ONCE):
        found = tokenizer.encode_batch_fast(words[at : at + WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)
        parts.append(pa.array([e.ids for e in found], parts[0].type))
    return pa.concat_arrays(parts)


def read_definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def split_words(docs: DataFrame, special: list[str]) -> DataFrame:
    """(doc_id, words, text): the words of every row, or its text where the tokenizer has to split it."""
    text = F.coalesce("text", F.lit(""))
    unusual = text.rlike("|".join([r"\p{Cn}", *(r"\Q" + t + r"\E" for t in special)]))
    return docs.select(
        "doc_id",
        F.when(~unusual, F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))).alias("words"),
        F.when(unusual, text).alias("text"),
    )


class Encoder:
    """A tokenizer with the distinct words met so far. Its own threads are off, as Spark runs a process on every core."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.special = Tokenizer.from_str(definition), _special_tokens(definition)
        self.words = WordTable(lambda words: _encode_words(self.tokenizer, words))

    def encode(self, batch: pa.RecordBatch) -> pa.ListArray:
        """The ids of every row of (words, text); the tokenizer splits the text of rows without words."""
        return self.words.ids_of_rows(filled(batch["words"], lambda row: _split_by_tokenizer(self.tokenizer, self.special, batch["text"][row].as_py())))


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """The encoder of a definition, made once a process."""
    return Encoder(definition)


def _encoder(spark: SparkSession, definition: str) -> Step:
    """From batches of (doc_id, words, text) to (doc_id, ids)."""
    shared = spark.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], encoder.encode(batch)], ["doc_id", "ids"])

    return encoded


def byte_pieces(definition: str) -> list[bytes]:
    """The bytes of every id. Byte-level vocabularies write each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    parsed = json.loads(definition)
    pieces = {i: bytes(to_byte[c] for c in piece) for piece, i in parsed["model"]["vocab"].items() if all(c in to_byte for c in piece)}
    pieces |= {t["id"]: t["content"].encode() for t in parsed.get("added_tokens", [])}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def _decoder(spark: SparkSession, definition: str) -> Step:
    """Adds the text of the ids. The table from id to piece is as large as the vocabulary, so every task gets it whole."""
    shared = spark.sparkContext.broadcast(byte_pieces(definition))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            counts = batch["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            joined = pieces.take(batch["ids"].flatten())
            size = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False))]) if len(joined) else np.zeros(1, np.int64)
            data = memoryview(joined.buffers()[2] or b"")
            ends = size[np.cumsum(counts)]
            begins = size[np.cumsum(counts) - counts]
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(begins, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return decoded


IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))
TEXT = T.StructField("text", T.StringType())


def without_special_tokens(definition: str) -> str:
    """The tokenizer's definition for texts in which the names of special tokens are plain text."""
    return json.dumps(json.loads(definition) | {"added_tokens": []})


def encode(docs: DataFrame, tokenizer_path: str, special_tokens: bool = True) -> DataFrame:
    """(doc_id, ids) for every row; ids are those of the tokenizer without added special tokens.

    The names of special tokens in a text give their ids, or those of plain
    text if ``special_tokens`` is off.
    """
    definition = read_definition(tokenizer_path)
    definition = definition if special_tokens else without_special_tokens(definition)
    split = split_words(docs, _special_tokens(definition))
    return split.mapInArrow(_encoder(docs.sparkSession, definition), T.StructType([docs.schema["doc_id"], IDS]))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` of the ids; special tokens are kept.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    step = _decoder(encoded.sparkSession, read_definition(tokenizer_path))
    return encoded.select("doc_id", "ids").mapInArrow(step, T.StructType([encoded.schema["doc_id"], IDS, TEXT]))


def encode_and_decode(docs: DataFrame, tokenizer_path: str, then: Step | None = None, fields: tuple = (IDS, TEXT)) -> DataFrame:
    """(doc_id, ids, text) for every row, the text being that of the ids.

    Both steps run in one Python process a task. ``then`` may turn the batches
    into others, of ``doc_id`` and ``fields``, before they leave it.
    """
    definition = read_definition(tokenizer_path)
    encoder, decoder = _encoder(docs.sparkSession, definition), _decoder(docs.sparkSession, definition)
    steps = (lambda batches: then(decoder(encoder(batches)))) if then else (lambda batches: decoder(encoder(batches)))
    return split_words(docs, _special_tokens(definition)).mapInArrow(steps, T.StructType([docs.schema["doc_id"], *fields]))


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256); ids are hashed as little-endian 32-bit numbers."""
    for batch in batches:
        counts = batch["ids"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(counts)
        flat = batch["ids"].flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ids = [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends - counts, ends)]
        texts = [hashlib.sha256(t.as_py().encode()).hexdigest() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), pa.array(ids, pa.string()), pa.array(texts, pa.string())], DIGESTS)


DIGESTS = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    fields = (T.StructField(DIGESTS[1], T.LongType()), *(T.StructField(name, T.StringType()) for name in DIGESTS[2:]))
    return encode_and_decode(documents(spark, tables_dir), tokenizer_file(), digests, fields)
