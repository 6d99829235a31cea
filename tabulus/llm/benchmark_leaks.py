"""Benchmark items inside training texts, exact, edited or paraphrased.

Runs of words that few benchmark items share are seeds, and so are the rarest
ones of every short stretch of an item, but for wording that many items share
and that is too little of an item to make a find.  Texts are read once
against a fixed-size bit table of the seeds; where seeds are found, the words
around them form a passage.  Passages meet benchmark items in a join on their
seeds, and Smith-Waterman alignment then scores each pair, so changed, added
and missing words lower the score instead of hiding the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.llm.text import NOT_WORD, shingle_hashes, texts, word_hashes
from tabulus.session import shared_dir

SEED_WORDS = 3
#: Items of fewer words have seeds of two words: edits leave them no longer runs.
SHORT_ITEM = 12
#: Each stretch of so many runs keeps a seed, however many items share it.
STRETCH = 4
BIT_TABLE = 1 << 24
MATCH, MISMATCH, GAP = 2, -1, -1


def item_words(text: bytes) -> np.ndarray:
    """Words as letters and digits only, so punctuation does not hide a copy."""
    return word_hashes(text, breaks=NOT_WORD)


def seed_size(n_words: int, seed_words: int) -> int:
    """Words in a seed of an item; an item of one word is a seed by itself."""
    return min(n_words, seed_words if n_words >= SHORT_ITEM else min(seed_words, 2))


def _seed_rows(seed_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [item_words(t) for t in texts(batch.column(1))]
            seeds = [shingle_hashes(w, seed_size(len(w), seed_words)).view(np.int64) for w in words]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([w.view(np.int64) for w in words], kind), pa.array(seeds, kind)], ["item", "item_words", "seeds"]
            )

    return run


def _slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds & np.uint64(BIT_TABLE - 1)).astype(np.int64)


def find_seeds(words: np.ndarray, known: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs in the bit table, in the order of the text."""
    places, found = [], []
    for size in sizes:
        if size <= len(words):
            seeds = shingle_hashes(words, size)
            at = np.flatnonzero(known[_slots(seeds)])
            places.append(at)
            found.append(seeds[at])
    if not places:
        return np.zeros(0, np.int64), words[:0]
    at = np.concatenate(places)
    order = np.argsort(at, kind="stable")
    return at[order], np.concatenate(found)[order]


def passages(n_words: int, hits: np.ndarray, reach: int, seed_words: int) -> Iterator[tuple[int, int, slice]]:
    """Stretches ``(start, end, hits inside)`` of ``reach`` words around seeds.

    Stretches that touch are one, but none grows beyond four reaches of seeds,
    so alignments stay small however often a text repeats an item.
    """
    first = 0
    for k in range(1, len(hits) + 1):
        if k == len(hits) or hits[k] - hits[k - 1] > reach or hits[k] - hits[first] > 4 * reach:
            yield max(0, int(hits[first]) - reach), min(n_words, int(hits[k - 1]) + reach + seed_words), slice(first, k)
            first = k


def _passage_rows(bits: bytes, reach: int, sizes: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        kind = pa.list_(pa.int64())
        for batch in batches:
            rows, starts, found, inside = [], [], [], []
            for row, text in enumerate(texts(batch.column(1))):
                words = item_words(text)
                hits, seeds = find_seeds(words, known, sizes)
                for start, end, at in passages(len(words), hits, reach, max(sizes)):
                    rows.append(row)
                    starts.append(start)
                    found.append(words[start:end].view(np.int64))
                    inside.append(np.unique(seeds[at]).view(np.int64))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(found, kind), pa.array(inside, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "words", "seeds"])

    return run


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the passage word at which it ends.

    Rows of the score matrix are computed whole: a gap along the passage costs
    the same per word, so its best start is a running maximum.
    """
    steps = np.arange(1, len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        np.maximum(row, 0, out=row)
        row[1:] = np.maximum(row[1:], np.maximum.accumulate(row[1:] - GAP * steps) + GAP * steps)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
        above = row
    return best, end


def _aligned_rows(min_score: float):
    """Score each pair and count the words behind it.

    A pair that shares too few words to reach ``min_score`` gets 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, ends, sizes = [], [], []
            for passage, item in zip(batch.column(3), batch.column(4)):
                passage, item = passage.values.to_numpy(), item.values.to_numpy()
                enough = np.isin(item, passage).sum() >= min_score * len(item)
                best, end = align(passage, item) if enough else (0, 0)
                scores.append(best / (MATCH * max(1, len(item))))
                ends.append(end)
                sizes.append(len(item))
            ends = pa.array(np.array(ends, np.int64) + batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64()), ends, pa.array(sizes, pa.int64())], ["id", "item", "score", "end_word", "item_words"])

    return run


def item_seeds(items: DataFrame, min_score: float, max_items: int) -> DataFrame:
    """``(item, item_words, seed)``: the runs of words that lead from a text to an item.

    ``items`` has every run of an item in ``seeds``, in order.
    """
    pairs = items.select("item", "item_words", F.posexplode("seeds").alias("place", "seed"))
    shares = pairs.select("item", "item_words", "seed").distinct().groupBy("seed").agg(F.count("*").alias("shared"))
    stretch = F.floor(F.col("place") / STRETCH)
    item = Window.partitionBy("item", "item_words")
    most_shared = F.count("*").over(item.orderBy(F.desc("rarest"), stretch))
    return (
        pairs.join(shares, "seed")
        .withColumn("rarest", F.min("shared").over(Window.partitionBy("item", "item_words", stretch)))
        .withColumn("too_little", most_shared < min_score * F.count("*").over(item))
        .where((F.col("shared") <= max_items) | ((F.col("shared") == F.col("rarest")) & ~F.col("too_little")))
        .select("item", "item_words", "seed")
        .distinct()
    )


def benchmark_leaks(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_score: float = 0.5,
    max_items: int = 10,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """``(id_col, item_col, score, end_word, item_words)`` of each item found in a text.

    ``score`` is the alignment score over that of a full match, 1 for an exact
    copy; pairs below ``min_score`` are left out.  Runs of ``seed_words`` words
    in more than ``max_items`` items are seeds only where an item has no rarer
    ones nearby, so text that many items share is found as well.  The most
    shared stretches of an item are no seeds as long as they make up less than
    ``min_score`` of it: a text that holds only those can't reach the score, so
    a common opening doesn't pair every item with every text.  Items of
    fewer than ``SHORT_ITEM`` words have seeds of two words, or of their only
    one, and are found inside longer texts too.  NULL and empty texts and items match nothing;
    repeated rows give one result, as do several copies in one text (the best)
    and rows that share an id but not their text.
    """
    shared_dir(df.sparkSession)
    items = benchmark.select(ref(item_col).alias("item"), ref(item_text_col).alias("text"))
    kind, item_kind = df.schema[id_col].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    items = items.mapInArrow(_seed_rows(seed_words), f"item {item_kind}, item_words array<long>, seeds array<long>").checkpoint()
    seeds = item_seeds(items, min_score, max_items).checkpoint()
    lengths = [n for (n,) in items.select(F.size("item_words")).distinct().collect() if n]
    reach, sizes = max(lengths, default=0), sorted({seed_size(n, seed_words) for n in lengths} or {seed_words})
    # At most BIT_TABLE slots come back, however large the benchmark is.
    used = seeds.select(F.col("seed").bitwiseAND(BIT_TABLE - 1).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)
    known = np.zeros(BIT_TABLE, bool)
    known[used] = True
    # Rows may share an id, or have none, and still hold different texts.
    row = F.struct(ref(id_col).alias("id"), F.xxhash64(ref(text_col)).alias("version"))
    docs = df.select(row.alias("row"), ref(text_col).alias("text"))
    found = docs.mapInArrow(
        _passage_rows(np.packbits(known).tobytes(), reach, sizes), f"row struct<id: {kind}, version: long>, start long, words array<long>, seeds array<long>"
    )
    matched = (
        found.withColumn("seed", F.explode("seeds"))
        .join(seeds, "seed")
        .groupBy("row", "item", "start", F.xxhash64("item_words"))
        .agg(F.first("words").alias("words"), F.first("item_words").alias("item_words"))
        .select("row.id", "item", "start", "words", "item_words")
    )
    scored = matched.mapInArrow(_aligned_rows(min_score), f"id {kind}, item {item_kind}, score double, end_word long, item_words long")
    best = scored.where(F.col("score") >= min_score).groupBy("id", "item").agg(F.max(F.struct("score", "end_word", "item_words")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.score", "best.end_word", "best.item_words")


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with their alignment scores."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return benchmark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
