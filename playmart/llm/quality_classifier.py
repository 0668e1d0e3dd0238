"""A quality classifier: a linear support vector machine over Naive Bayes features.

A text is a set of byte n-grams (hashed), plus indicators of how large a
share of its two-word n-grams has the same word twice. Each indicator is scaled by its log-count ratio between good and poor
documents, and a linear hinge-loss model is fitted on the scaled vectors by
dual coordinate descent. A logistic curve, fitted on documents that the model
did not see, turns margins into probabilities.

The model is fitted on the driver from a bounded sample: at most
``SAMPLE_ROWS`` labelled documents, drawn by a hash of the id. Every document
is then scored where it lies; only the weights, of fixed size, are sent out.
NULL and empty texts have no n-grams and get the score of the bias. Without
labelled rows of both kinds every score is the share of good ones, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.storage import documents
from playmart.sources.tables import read_table

FEATURE_BITS = 18
GRAM_BYTES = (3, 5)
REPEAT_SHARES = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
SAMPLE_ROWS = 6000
GOOD_FROM = 0.3


def features(text: str | None) -> np.ndarray:
    """The numbers of the indicators that the text sets."""
    data = (text or "").encode()
    if len(data) < max(GRAM_BYTES):
        return np.zeros(0, np.int64)
    eight = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    found = []
    for n in GRAM_BYTES:
        grams = (eight[: len(data) - n + 1] << np.uint64(64 - 8 * n)) + np.uint64(n)
        hashed = ((grams ^ (grams >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)
        seen = np.zeros(1 << FEATURE_BITS, bool) if len(data) > 50_000 else None
        if seen is None:
            found.append(np.unique(hashed.astype(np.int64)))
        else:
            seen[hashed.astype(np.int64)] = True
            found.append(np.flatnonzero(seen))
    words = data.split()
    twice = sum(map(bytes.__eq__, words, words[1:])) / max(len(words), 1)
    repeats = (1 << FEATURE_BITS) + np.flatnonzero(twice > np.array(REPEAT_SHARES))
    return np.append(np.unique(np.concatenate(found)), repeats)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each indicator, the log of its smoothed share among good over that among poor documents."""
    size = (1 << FEATURE_BITS) + len(REPEAT_SHARES)
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == kind] or [np.zeros(0, np.int64)]), minlength=size) for kind in (True, False)]
    return np.log(counts[0] / (1 + good.sum())) - np.log(counts[1] / (1 + (~good).sum()))


def dual_coordinate_descent(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss, one dual variable at a time.

    A row's values are its ratios divided by their length. Poor documents, the
    fewer, weigh more in proportion.
    """
    signs = np.where(good, 1.0, -1.0)
    bound = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            changed = min(max(alpha[i] - slope / (values[i] @ values[i] + 1), 0.0), bound[i])
            if changed != alpha[i]:
                step = (changed - alpha[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = changed
    return weights, bias


def logistic_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve from margin to probability, by Newton steps with a slight pull to zero."""
    x, fit = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        gradient = x.T @ (p - good) + 1e-2 * fit
        fit -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient)
    return float(fit[0]), float(fit[1])


class Model:
    """Fitted weights; ``scores`` gives the probability that a text is good."""

    def __init__(self, texts_features: list[np.ndarray], good: np.ndarray):
        self.ratios, self.weights, self.bias = np.zeros(1), None, 0.0
        self.curve = (0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
        held = np.arange(len(good)) % 4 == 0
        if all(0 < part.sum() < len(part) for part in (good[held], good[~held])):
            self._fit([r for r, h in zip(texts_features, held) if not h], good[~held])
            self.curve = logistic_fit(np.array([self.margin(r) for r, h in zip(texts_features, held) if h]), good[held])

    def _fit(self, rows: list[np.ndarray], good: np.ndarray) -> None:
        self.ratios = log_count_ratios(rows, good)
        self.weights, self.bias = dual_coordinate_descent(rows, good, self.ratios)

    def margin(self, row: np.ndarray) -> float:
        if self.weights is None:
            return 0.0
        values = self.ratios[row]
        return float(self.weights[row] @ values / max(np.linalg.norm(values), 1e-9) + self.bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] * self.margin(features(text)) + self.curve[1], -30, 30))))


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from (text, good), of which at most ``sample_rows`` rows are used.

    Rows are learned from in the order of a hash of their text, so equal
    samples give equal models in whatever order they arrive.
    """

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["place"], batch["good"], pa.array([features(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))], ["place", "good", "features"])

    rows = labelled.select(F.xxhash64("text").alias("place"), "good", "text").limit(sample_rows).mapInArrow(featured, "place long, good boolean, features array<int>").toArrow()
    rows = rows.sort_by([("place", "ascending"), ("good", "ascending")])
    return Model([np.array(r, np.int64) for r in rows["features"].to_numpy()], np.array(rows["good"].to_pylist(), bool))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([shared.value.score(t.as_py()) for t in batch["text"]], pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id, whose labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the probability that it is of good quality."""
    docs = documents(spark, tables_dir)
    drawn = (
        read_table(spark, tables_dir, "labels").where(~held_out() & F.col("quality").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).select(F.col("doc_id").alias("of"), (F.col("quality") == 1).alias("good"))
    )
    model = fit(docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("of")).select("text", "good"))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
