"""Text quality from a byte-level convolutional network in NumPy.

A filter looks at ``WIDTH`` neighbouring bytes.  The text is covered by
overlapping chunks of two blocks each; every filter keeps its strongest
response in each chunk, and the mean, largest and smallest chunk response of
all filters are combined into one probability.  Whole texts are read, in
pieces of bounded size.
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
from tabulus.llm.text import texts

FILTERS = 16
WIDTH = 5
BLOCK = 256
PIECE_BLOCKS = 64
SAMPLE_ROWS = 4000
PASSES = 8


@dataclass
class ByteNetwork:
    """``filters[j, byte]`` is what a byte at offset ``j`` adds to each filter."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def start(seed: int = 11) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        return ByteNetwork(
            rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            rng.normal(0, 0.1, 3 * FILTERS).astype(np.float32),
            0.0,
        )

    def blocks(self, data: np.ndarray, places: bool = False):
        """Strongest response of each filter in each block, and where it is."""
        best, where = [], []
        last = max(1, len(data) - WIDTH + 1)
        for at in range(0, last, BLOCK * PIECE_BLOCKS):
            n = min(BLOCK * PIECE_BLOCKS, last - at)
            rows = -(-n // BLOCK)
            out = np.full((rows * BLOCK, FILTERS), -1e9, np.float32)
            out[:n] = self.offsets
            for j in range(WIDTH):
                out[:n] += self.filters[j].take(data[at + j : at + j + n], axis=0)
            out = out.reshape(rows, BLOCK, FILTERS)
            if places:
                top = out.argmax(axis=1)
                where.append(top + (at + BLOCK * np.arange(rows))[:, None])
                best.append(np.take_along_axis(out, top[:, None], axis=1)[:, 0])
            else:
                best.append(out.max(axis=1))
        return np.concatenate(best), np.concatenate(where) if places else None

    def score(self, text: bytes) -> float:
        blocks, _ = self.blocks(_bytes(text))
        return float(_logistic(self.weights @ _summary(_chunks(blocks)) + self.bias))


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)


def _chunks(blocks: np.ndarray) -> np.ndarray:
    """Chunks of two neighbouring blocks, each overlapping the next by half."""
    pooled = np.maximum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
    return np.maximum(pooled, 0)


def _summary(chunks: np.ndarray) -> np.ndarray:
    return np.concatenate([chunks.mean(axis=0), chunks.max(axis=0), chunks.min(axis=0)])


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(rows: list[tuple[bytes, int]], passes: int = PASSES, seed: int = 11) -> ByteNetwork:
    """Fit by Adam on the log loss, one text at a time in a seeded order."""
    net = ByteNetwork.start(seed)
    rng = np.random.default_rng(seed)
    params = [net.filters, net.offsets, net.weights, np.zeros(1, np.float32)]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    step, batch = 0, 16
    pooled = np.arange(FILTERS)
    for turn in range(passes):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in params]
            for text, y in (rows[k] for k in order[at : at + batch]):
                data = _bytes(text)
                blocks, where = net.blocks(data, places=True)
                chunks = _chunks(blocks)
                seen = _summary(chunks)
                miss = float(_logistic(net.weights @ seen + params[3][0])) - y
                grads[2] += miss * seen
                grads[3] += miss
                back = miss * net.weights.reshape(3, FILTERS)
                down = np.repeat(back[:1] / len(chunks), len(chunks), axis=0)
                down[chunks.argmax(axis=0), pooled] += back[1]
                down[chunks.argmin(axis=0), pooled] += back[2]
                down[chunks <= 0] = 0
                spots = where
                if len(blocks) > 1:
                    spots = np.where(blocks[:-1] >= blocks[1:], where[:-1], where[1:])
                grads[1] += down.sum(axis=0)
                for j in range(WIDTH):
                    np.add.at(grads[0][j], (data[spots + j], pooled[None, :]), down)
            step += 1
            rate = 0.01 * (1 - turn / passes)
            for p, g, m, v in zip(params, grads, first, second):
                g /= batch
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.bias = float(params[3][0])
    return net


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        rows += zip(texts(batch.column(1)), batch.column(2).to_pylist())
    net = fit_network(rows) if rows else ByteNetwork.start()
    flat = np.concatenate([net.filters.ravel(), net.offsets, net.weights, [net.bias]]).astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], ["model"])


def fit_quality(docs: DataFrame, labels: DataFrame, fitting: Column, label: str = "quality", max_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Fit on at most ``max_rows`` labelled rows where ``fitting`` holds, in one task.

    Without any labelled row the network stays at its seeded start.
    """
    sample = labelled_sample(docs, labels, label, fitting, max_rows)
    # The texts are read by many tasks; only the sample is gathered into one.
    fitted = sample.repartition(1).sortWithinPartitions("place", "text").mapInArrow(_fit_task, "model binary").collect()
    flat = np.frombuffer(bytes(fitted[0]["model"]), np.float32) if fitted else None
    net = ByteNetwork.start()
    if flat is not None:
        cut = net.filters.size
        net.filters = flat[:cut].reshape(net.filters.shape)
        net.offsets = flat[cut : cut + FILTERS]
        net.weights = flat[cut + FILTERS : -1]
        net.bias = float(flat[-1])
    return net


def quality_score(net: ByteNetwork, text: Column) -> Column:
    """Probability that a text is good; NULL is read as an empty text."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series([net.score((t or "").encode()) for t in column], dtype="float64")

    return score(text)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = fold("doc_id", 3) == 1
    net = fit_quality(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(net, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
