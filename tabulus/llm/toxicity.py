"""Toxic text: logistic regression over hashed word n-grams, fitted by FTRL-Proximal.

Features are the distinct words, word pairs and pairs that skip one word of a
text, hashed into ``SLOTS`` slots.  Each slot has its own learning rate and an
L1 penalty sets most weights to exactly zero, so the model that goes to the
executors is a short list of slots and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.llm.samples import fold, labelled_sample
from tabulus.llm.text import NOT_WORD, distinct, mix, texts, word_hashes

SLOTS = 1 << 20
SAMPLE_ROWS = 16000
PASSES = 5


def features(text: bytes) -> np.ndarray:
    """Distinct slots of a text; slot 0 is the intercept."""
    words = word_hashes(text, breaks=NOT_WORD)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    slots = np.concatenate([words, pairs, skips]) % np.uint64(SLOTS - 1) + np.uint64(1)
    return np.concatenate([[0], distinct(slots)]).astype(np.int32)


@dataclass
class SparseModel:
    slots: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(SLOTS, np.float32)
        out[self.slots] = self.weights
        return out


def fit_ftrl(
    rows: list[tuple[np.ndarray, int]], passes: int = PASSES, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0
) -> SparseModel:
    """FTRL-Proximal over ``(slots, label)`` rows in their given order."""
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(slots):
        zs = z[slots]
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[slots])) / alpha + l2)

    for _ in range(passes):
        for slots, y in rows:
            w = weights(slots)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            grown = np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])
            z[slots] += g - grown / alpha * w
            n[slots] += g * g
    w = weights(np.arange(SLOTS))
    used = np.flatnonzero(w)
    return SparseModel(used.astype(np.int32), w[used].astype(np.float32))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = pa.array([features(t) for t in texts(batch.column(1))], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), slots, batch.column(2)], ["place", "slots", "y"])


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        rows += [(s.values.to_numpy(), y) for s, y in zip(batch.column(1), batch.column(2).to_pylist())]
    model = fit_ftrl(rows)
    yield pa.RecordBatch.from_arrays([pa.array(model.slots), pa.array(model.weights)], ["slot", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, fitting: Column, label: str = "toxic", max_rows: int = SAMPLE_ROWS) -> SparseModel:
    """Fit on at most ``max_rows`` labelled rows where ``fitting`` holds.

    Features are made where the texts are; one task then walks the rows in a
    fixed order, as the method is sequential.  The result has at most
    ``SLOTS`` weights.
    """
    sample = labelled_sample(docs, labels, label, fitting, max_rows)
    rows = sample.mapInArrow(_feature_rows, "place long, slots array<int>, y int")
    fitted = rows.repartition(1).sortWithinPartitions("place", "slots").mapInArrow(_fit_task, "slot int, weight float").toPandas()
    return SparseModel(fitted["slot"].to_numpy(np.int32), fitted["weight"].to_numpy(np.float32))


def toxicity_score(model: SparseModel, text: Column) -> Column:
    """Probability that a text is toxic; NULL is read as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.dense()
        for column in batches:
            sums = np.array([weights[features((t or "").encode())].sum(dtype=float) for t in column], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
