"""Phrases whose words keep company more often than chance explains.

Counting every run of words exactly would mean shuffling nearly all of the
text, as most runs occur once.  So a first pass shuffles four bytes a run and
summarises each hash partition by the Misra-Gries method: with more counters
than the partition's mass divided by the threshold, every frequent run keeps a
counter.  The survivors become a bit table of fixed size.  A second pass counts
only the runs found in that table, by their words, so neither a shared hash nor
a full table can change a result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.llm.text import mix, texts, word_hashes, word_spans
from tabulus.session import shared_dir

TABLE_BITS = 27
CHUNK_BYTES = 1 << 21
#: Times the counters that a summary needs; more of them leave fewer runs in doubt.
SPARE = 4
HELD_RUNS = 1 << 23
HELD_PHRASES = 1 << 19
RANKED_PARTS = 64

#: Phrases never reach across these bytes.
STOP = np.zeros(256, dtype=bool)
STOP[[10, 11, 12, 13, *b".,;:!?"]] = True
BREAK = STOP.copy()
BREAK[[9, 32]] = True

_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """``(language, text)``: the texts of each language, cut where phrases end."""
    by_lang: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
        by_lang.setdefault(lang, []).append(text)
    del text
    for lang in list(by_lang):
        text = b"\n".join(by_lang.pop(lang))
        data, at = np.frombuffer(text, np.uint8), 0
        while at < len(text):
            end, reach = len(text), CHUNK_BYTES
            while at + reach < len(text):
                stops = np.flatnonzero(STOP[data[at : at + reach]])
                if len(stops):
                    end = at + int(stops[-1]) + 1
                    break
                reach *= 2
            yield lang, text[at:end]
            at = end


def _runs(lang: str, text: bytes, max_words: int):
    """Word spans of a text and, one length after another, ``(first word, hash)`` of its runs."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data, BREAK)
    words = word_hashes(text, breaks=BREAK)
    piece = np.cumsum(STOP[data], dtype=np.int32)[starts] if len(starts) else starts
    salt = np.uint64(zlib.crc32(lang.encode()) + 1)

    def found():
        run = words
        for size in range(1, max_words + 1):
            if size > 1:
                run = run[:-1] * _ODD + words[size - 1 :]
            first = np.flatnonzero(piece[: len(run)] == piece[size - 1 :]) if len(run) else np.zeros(0, np.int64)
            yield first, mix(run[first] + salt * np.uint64(size))

    return starts, ends, found()


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``keys`` with their numbers of occurrences."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
    return keys[edges[:-1]], np.diff(edges)


def _summary_rows(max_words: int, part_bits: int):
    """Each task's counts per hash partition: runs seen once, and the others."""
    below = np.uint64(64 - part_bits)
    kinds = {"part": pa.int32(), "mass": pa.int64(), "once": pa.binary(), "many": pa.binary()}

    def made(*columns):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    def flushed(hashes):
        hashes.sort()
        cuts = [*np.searchsorted(hashes, np.arange(1 << part_bits, dtype=np.uint64) << below).tolist(), len(hashes)]
        parts = [(part, lo, hi) for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
        none = [None] * len(parts)
        # The masses are rows of their own that sort first.
        yield made([part for part, _, _ in parts], [hi - lo for _, lo, hi in parts], none, none)
        # One partition at a time, so that only the hashes themselves are held whole.
        for part, lo, hi in parts:
            keys, counts = _counted(hashes[lo:hi])
            short, counts = (keys << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32), counts.astype(np.uint32)
            once = counts == 1
            yield made([part], [None], [short[once].tobytes()], [np.stack([short[~once], counts[~once]]).tobytes()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(HELD_RUNS, np.uint64), 0
        for batch in batches:
            for lang, text in _joined(batch):
                for _, hashes in _runs(lang, text, max_words)[2]:
                    while len(hashes):
                        fits = hashes[: HELD_RUNS - size]
                        held[size : size + len(fits)] = fits
                        size, hashes = size + len(fits), hashes[len(fits) :]
                        if size == HELD_RUNS:
                            yield from flushed(held)
                            size = 0
        if size:
            yield from flushed(held[:size])

    return run


class Summary:
    """Misra-Gries counters of one hash partition.

    With ``capacity`` above mass / threshold, fewer than ``threshold`` are ever
    taken off one counter, so a value with that many occurrences survives.
    """

    def __init__(self, capacity: int):
        self.capacity, self.taken = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.capacity:
            self.merge()

    def merge(self) -> None:
        """Add the waiting counters, then take the largest surplus one off all."""
        parts = [(self.keys, self.counts), *self.waiting]
        keys, counts = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        keys, counts = keys[edges], np.add.reduceat(counts, edges) if len(edges) else counts
        if len(keys) > self.capacity:
            surplus = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.taken += surplus
            keys, counts = keys[counts > surplus], counts[counts > surplus] - surplus
        self.keys, self.counts, self.waiting, self.size = keys, counts, [], 0

    def survivors(self, threshold: int) -> np.ndarray:
        """Values that may have ``threshold`` occurrences; none that has is missing."""
        self.merge()
        return self.keys[self.counts + self.taken >= threshold]


def _survivor_bits(threshold: int, part_bits: int):
    """Each hash partition's own stretch of the bit table, compressed."""
    spare = np.uint32(32 - (TABLE_BITS - part_bits))

    def bits(part, summary):
        table = np.zeros(1 << (TABLE_BITS - part_bits), bool)
        table[summary.survivors(threshold) >> spare] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([zlib.compress(np.packbits(table).tobytes(), 1)])], ["part", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, mass, summary = None, 0, None
        for batch in batches:
            numbers = (c.to_pylist() for c in batch.columns[:2])
            for part, more, once, many in zip(*numbers, *map(texts, batch.columns[2:])):
                if part != at:
                    if summary is not None:
                        yield bits(at, summary)
                    at, mass, summary = part, 0, None
                if more is not None:
                    mass += more
                    continue
                summary = summary or Summary(SPARE * mass // threshold + 1)
                keys = np.frombuffer(once, np.uint32)
                summary.add(keys, np.ones(len(keys), np.int64))
                keys, counts = np.frombuffer(many, np.uint32).reshape(2, -1)
                summary.add(keys, counts.astype(np.int64))
        if summary is not None:
            yield bits(at, summary)

    return run


def _phrase_counts(max_words: int, packed):
    """Counts of the runs in the bit table, by their words; ``""`` counts all words."""

    def rows(lang, names, counts):
        columns = [pa.array([lang] * len(names), pa.string()), pa.array(names, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(packed.value), np.uint8)
        totals: dict[str, int] = {}
        # Per language, the words and the count of each hash.
        held: dict[str, tuple[dict[int, bytes], dict[int, int]]] = {}
        for batch in batches:
            for lang, text in _joined(batch):
                starts, ends, found = _runs(lang, text, max_words)
                totals[lang] = totals.get(lang, 0) + len(starts)
                names, counts = held.setdefault(lang, ({}, {}))
                folded = text.lower()
                for size, (first, hashes) in enumerate(found, 1):
                    bit = hashes >> np.uint64(64 - TABLE_BITS)
                    kept = (table[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
                    first, hashes = first[kept], hashes[kept]
                    order = np.argsort(hashes, kind="stable")
                    first = first[order]
                    keys, times = _counted(hashes[order])
                    for key, at, n in zip(keys.tolist(), first[np.cumsum(times) - times].tolist(), times.tolist()):
                        if key in counts:
                            counts[key] += n
                        else:
                            names[key] = b" ".join([folded[starts[k] : ends[k]] for k in range(at, at + size)])
                            counts[key] = n
                if sum(len(c) for _, c in held.values()) > HELD_PHRASES:
                    # What was seen once goes first, as the others are likelier to come again.
                    for lang, (names, counts) in held.items():
                        once = [key for key, n in counts.items() if n == 1]
                        yield rows(lang, [names.pop(key) for key in once], [counts.pop(key) for key in once])
                    while held and sum(len(c) for _, c in held.values()) > HELD_PHRASES // 2:
                        lang, (names, counts) = held.popitem()
                        yield rows(lang, names.values(), counts.values())
        for lang, (names, counts) in held.items():
            yield rows(lang, names.values(), counts.values())
        for lang, n in totals.items():
            yield rows(lang, [b""], [n])

    return run


def frequent_phrases(
    df: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10, max_words: int = 3
) -> DataFrame:
    """``(lang, phrase, n)`` of every run of 1 to ``max_words`` words found ``min_count`` times.

    A-Z is lower-cased, words end at spaces and tabs, and phrases at line breaks
    and ``. , ; : ! ?``.  The phrase ``""`` has the number of all words of a
    language.  A NULL language is ``und``; NULL texts are empty.
    """
    spark: SparkSession = df.sparkSession
    shared_dir(spark)
    docs = df.select(F.coalesce(ref(lang_col), F.lit("und")).alias("lang"), ref(text_col).alias("text"))
    part_bits = (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    part_bits = min(part_bits, TABLE_BITS - 3)
    summaries = docs.mapInArrow(_summary_rows(max_words, part_bits), "part int, mass long, once binary, many binary")
    # Descending, so that each partition's masses come before its counts.
    stretches = (
        summaries.repartition("part")
        .sortWithinPartitions("part", F.col("mass").desc_nulls_last())
        .mapInArrow(_survivor_bits(min_count, part_bits), "part int, bits binary")
        .collect()
    )
    size = 1 << (TABLE_BITS - part_bits - 3)
    table = bytearray(1 << (TABLE_BITS - 3))
    for part, bits in stretches:
        table[part * size : (part + 1) * size] = zlib.decompress(bits)
    packed = spark.sparkContext.broadcast(zlib.compress(bytes(table), 1))
    counts = docs.mapInArrow(_phrase_counts(max_words, packed), "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == "")).checkpoint()


def _words(first, size):
    """``size`` words of the array column ``words`` from place ``first``, joined."""
    return F.array_join(F.slice("words", first, size), " ")


def collocations(df: DataFrame, min_count: int = 10, max_words: int = 3, inside: int = 50, keep: int = 2000, **columns) -> DataFrame:
    """The ``keep`` phrases of each language that stand out most from their parts.

    A phrase of ``a`` occurrences cut into parts of ``l`` and ``r`` scores
    ``floor(1000000 * a * a / (l * r))`` at its weakest cut.  A phrase goes if a
    longer frequent one that contains it has at least ``inside`` percent of its
    occurrences.  Ties go to more occurrences, then to the smaller phrase by
    bytes.  Columns: lang, rank, phrase, a, l, r, n (all words of the language),
    score.
    """
    counts = frequent_phrases(df, min_count=min_count, max_words=max_words, **columns)
    runs = counts.where("phrase != ''")
    phrases = runs.withColumn("words", F.split("phrase", " ")).where("size(words) > 1").withColumnRenamed("n", "a")

    size = F.size("words")
    cuts = F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    cut = phrases.select("lang", "phrase", "a", "words", cuts).select(
        "lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("left"), _words(F.col("k") + 1, size - F.col("k")).alias("right")
    )
    parts = runs.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    scored = cut.join(parts, ["lang", "left"]).join(parts.select("lang", F.col("left").alias("right"), F.col("l").alias("r")), ["lang", "right"])
    a, l, r = (f"cast({c} as decimal(38, 0))" for c in "alr")
    scored = scored.withColumn("score", F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    places = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda at: _words(at, m)),
        )
    )
    contained = (
        phrases.where("size(words) > 2")
        .select("lang", F.explode(F.array_distinct(places)).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    alone = weakest.join(contained, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * inside)
    order = (F.desc("score"), F.desc("a"), "phrase")
    # The best of every part come first, so that no task ranks a whole language.
    ranked = alone.select("lang", "phrase", "a", "cut.*").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= keep)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
