"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed to a fixed number of
features.  From labelled texts each feature gets the log of how much more
often toxic texts have it than others, or 0 where the difference may be
chance; a logistic regression is then trained on the features multiplied by
these ratios.  The model is one weight per
feature, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.words import slices

ORDERS = (3, 4, 5)
FEATURE_BITS = 18
#: The model is fitted in one task on at most this many labelled texts, chosen by a hash of their ids.
SAMPLE = 8_000
#: Texts scoring this much or more count as toxic.
THRESHOLD = 0.3
EPOCHS, RATE, SHRINK, SMOOTH = 4, 0.5, 1e-6, 2.0
#: A feature counts if toxic texts have it this many standard errors more or less often than all texts.
LEAST_EVIDENCE = 4.0
#: Scale of the regression's inputs, which sets how far one text moves the weights.
SCALE = 0.1


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Each text's distinct features, sorted.  A-Z count as lower case; null is empty."""
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for text in texts:
        marks = []
        # Long texts are taken in stretches that overlap by the longest n-gram, so that memory stays small.
        text = (text or "")
        for at in range(0, len(text), 1 << 20):
            codes = np.frombuffer(text[at:at + (1 << 20) + max(ORDERS) - 1].encode("utf-32-le", "replace"), np.uint32)
            codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
            gram = codes
            for order in range(2, max(ORDERS) + 1):
                if len(gram) < 2:
                    break
                gram = gram[:-1] * np.uint32(0x01000193) + codes[order - 1:]
                if order in ORDERS:
                    seen[(gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)] = True
        found = np.flatnonzero(seen).astype(np.uint32)
        seen[found] = False
        yield found


class Model:
    """Logistic regression over ratio-scaled features; ``weights`` already contain the ratios."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, found: np.ndarray) -> float:
        if not len(found):
            return 0.0
        z = self.bias + float(self.weights[found].sum())
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> Model:
        """``labels`` are 0 or 1.  Without both kinds nothing tells texts apart, and all score about 0."""
        size, toxic = 1 << FEATURE_BITS, labels == 1
        if toxic.all() or not toxic.any():
            return cls(np.zeros(size), -30.0)
        prior = np.log(toxic.sum() / (~toxic).sum())
        share = toxic.mean()
        counts = [np.zeros(size), np.zeros(size)]
        for found, label in zip(rows, labels):
            counts[label][found] += 1
        # Smoothing in proportion to the classes gives features never seen a ratio of 0.
        ratio = SCALE * (np.log(counts[1] / share + SMOOTH) - np.log(counts[0] / (1 - share) + SMOOTH))
        expected = (counts[0] + counts[1]) * share
        ratio[np.abs(counts[1] - expected) < LEAST_EVIDENCE * np.sqrt(np.maximum(expected * (1 - share), 0.25))] = 0
        weights, bias, squares = np.zeros(size), prior, np.full(size, 1e-8)
        order = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for i in order.permutation(len(rows)):
                found = rows[i]
                x = ratio[found]
                error = 1 / (1 + np.exp(-np.clip(bias + weights[found] @ x, -30, 30))) - labels[i]
                step = error * x + SHRINK * weights[found]
                squares[found] += step * step
                weights[found] -= RATE * step / np.sqrt(squares[found])
                bias -= 0.01 * error
        return cls(weights * ratio, bias)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on ``labels`` (``doc_id`` and ``toxic``, 0 or 1), at most ``sample`` of them, drawn by a hash of the ids."""
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, toxic = [], []
        for part in slices(batches):
            rows.extend(features(part.column(0).to_pylist()))
            toxic.append(part.column(1).to_numpy())
        model = Model.fit(rows, np.concatenate(toxic) if toxic else np.zeros(0, np.int32))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], names=["weights", "bias"])
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic").repartition(1).sortWithinPartitions("toxic", F.xxhash64("text"))
    found = rows.mapInArrow(train, "weights binary, bias double").first()
    return Model(np.frombuffer(found.weights, np.float32), found.bias) if found else Model.fit([], np.zeros(0, np.int32))


def scorer(spark: SparkSession, model: Model) -> Callable[..., Column]:
    """A function of a text column that gives the model's score, 0 to 1, higher for texts more likely toxic.

    All of a text is looked at, and nothing else.  A null, empty or very short
    text has no features and scores 0.
    """
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = Model(*shared.value)
        return pa.array([own.score(found) for found in features(texts.to_pylist())], pa.float64())
    return score


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns, by a model learned from ``labels``."""
    return docs.where(scorer(docs.sparkSession, fit(docs, labels))("text") < threshold)


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels were set aside, by a
    checksum of their ids, to measure the model.
    """
    tables_dir = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    score = scorer(spark, fit(docs, labels))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
