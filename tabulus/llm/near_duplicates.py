"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning,
exact verification.

Documents are sets of word shingles.  Documents with equal sets are one class.
Each class gets a MinHash signature, cut into bands; classes sharing a band
are candidates.  A candidate pair is judged on its signatures batch by batch:
after ``n`` compared hashes with ``m`` matches, the similarity has a Beta
posterior, and the pair goes as soon as the probability that it reaches the
threshold falls below ``miss``.  What survives is verified on the full sets.

No bucket is turned into all of its pairs.  Every member is first compared
with its bucket's smallest id, which joins most copies into one component.
Only members of buckets that still hold several components are compared with
each other, inside tasks that each hold two bounded blocks of a bucket, and
only verified links between different components leave those tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.llm.text import distinct, shingle_hashes, texts, word_hashes
from tabulus.session import shared_dir

BANDS = 25
BAND_ROWS = 5
HASHES = BANDS * BAND_ROWS
BLOCK = 1000
LINKS_PER_TASK = 200_000

_SCALE = np.random.default_rng(7).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text, A-Z lower-cased."""
    return distinct(shingle_hashes(word_hashes(text), words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature; long sets are folded in piece by piece.

    Multiplying by an odd number permutes the 32-bit hashes.
    """
    out = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 2048):
        part = (shingles[at : at + 2048] >> np.uint64(32)).astype(np.uint32)
        np.minimum(out, np.multiply.outer(_SCALE, part).min(axis=1), out=out)
    return out


def least_matches(similarity: float, miss: float) -> np.ndarray:
    """Fewest matches after each band's worth of hashes that keep a pair.

    With a uniform prior, P(similarity >= s | m of n match) equals
    P(Binomial(n + 1, s) <= m).
    """
    out = []
    for n in range(BAND_ROWS, HASHES + 1, BAND_ROWS):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return np.array(out)


def surviving_pairs(left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], least: np.ndarray):
    """Mask of the index ``pairs`` whose signatures pass every batch."""
    a, b = pairs
    alive = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    for step, bound in enumerate(least):
        span = slice(step * BAND_ROWS, (step + 1) * BAND_ROWS)
        matches += (left[a[alive], span] == right[b[alive], span]).sum(axis=1)
        keep = matches >= bound
        alive, matches = alive[keep], matches[keep]
    mask = np.zeros(len(a), bool)
    mask[alive] = True
    return mask


def _signature_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, signs = [], [], []
            for text in texts(batch.column(1)):
                s = shingle_set(text, words)
                sizes.append(len(s))
                # Two independent sums over the set identify it.
                prints.append(b"".join(int(x).to_bytes(8, "little") for x in (s.sum(), (s * (s >> np.uint64(7))).sum())))
                signs.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(signs, pa.binary())],
                ["id", "n", "print", "sign"],
            )

    return run


def _set_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words).view(np.int64) for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return run


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(len(column), HASHES)


def _pair_filter(least: np.ndarray):
    def run(batches):
        for pdf in batches:
            if len(pdf):
                same = np.arange(len(pdf))
                pdf = pdf[surviving_pairs(_matrix(pdf.sa), _matrix(pdf.sb), (same, same), least)]
            yield pdf[["a", "b"]]

    return run


def overlap_reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach a Jaccard similarity of ``percent`` / 100."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _cross_links(rows, least: np.ndarray, percent: int) -> list[tuple]:
    """Verified links between the two blocks of one task that join components.

    Two components already joined here are not compared again, and a pair that
    shares several bands is left to the bucket of its first one.
    """
    _, _, band, first, second, block, ids, labels, signs, sets = rows
    labels = np.unique(labels, return_inverse=True)[1]
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    found = []
    for k in left:
        other = right[labels[right] != labels[k]]
        if first[0] == second[0]:
            other = other[other > k]
        other = other[surviving_pairs(signs, signs, (np.full(len(other), k), other), least)]
        same = (signs[other] == signs[k]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
        for j in other[same.argmax(axis=1) == band[0]]:
            if labels[j] != labels[k] and overlap_reaches(sets[k], sets[j], percent):
                found.append((min(ids[k], ids[j]), max(ids[k], ids[j])))
                labels[labels == labels[j]] = labels[k]
    return found


def _block_links(least: np.ndarray, percent: int):
    """Walk rows sorted by bucket and block pair; hold one block pair at a time."""

    def run(batches):
        held = None
        for pdf in chain(batches, [None]):
            if pdf is not None and not len(pdf):
                continue
            columns = None
            if pdf is not None:
                columns = [pdf[c].to_numpy() for c in ("bucket", "task", "band", "first", "second", "block", "id", "label")]
                columns += [_matrix(pdf["sign"]), pdf["shingles"].to_numpy()]
                empty = pdf[["id", "label"]].iloc[:0].set_axis(["a", "b"], axis=1)
            if held is not None and columns is not None:
                columns = [np.concatenate(c) for c in zip(held, columns)]
            elif columns is None:
                columns = held
            if columns is None:
                return
            cuts = np.flatnonzero((columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])) + 1
            edges = [0, *cuts, *([len(columns[0])] if pdf is None else [])]
            found = []
            for lo, hi in zip(edges, edges[1:]):
                found += _cross_links([c[lo:hi] for c in columns], least, percent)
            held = [c[edges[-1] :] for c in columns]
            yield type(empty)(found, columns=["a", "b"]) if found else empty

    return run


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``(id, shingles)`` of the documents in ``ids``, read from their texts."""
    kind = docs.schema["id"].dataType.simpleString()
    chosen = docs.join(ids.distinct().hint("shuffle_hash"), "id", "left_semi")
    sets = chosen.mapInArrow(_set_rows(words), f"id {kind}, shingles array<bigint>")
    # A repeated id keeps one of its texts.
    return sets.groupBy("id").agg(F.max("shingles").alias("shingles")).checkpoint()


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose full shingle sets reach ``percent`` / 100."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), words)
    shared = F.size(F.array_intersect("x", "y"))
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
    )
    return both.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``(id, label)``: the smallest id reachable from each id in ``edges (a, b)``.

    Labels spread along the edges and then jump to their label's label, so
    chains shorten by half each time.  The tables hold a few numbers a row and
    are shuffled in every step, so each is first gathered into partitions of
    about ``LINKS_PER_TASK`` rows; otherwise most of the disk would go to tiny
    shuffle files.
    """
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, 2 * edges.count() // LINKS_PER_TASK)
    both = edges.select("a", "b").union(edges.select("b", "a")).coalesce(tasks).checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("label")).checkpoint()
    labels = labels.coalesce(tasks)
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("a"), "label"), "a")
            .groupBy(F.col("b").alias("id"))
            .agg(F.min("label").alias("near"))
        )
        spread = labels.join(near, "id").select("id", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        heads = labels.select(F.col("id").alias("label"), F.col("label").alias("head"))
        labels = (
            spread.join(heads, "label", "left")
            .select("id", "was", F.least("label", "head").alias("label"))
            .checkpoint()
            .coalesce(tasks)
        )
        if labels.where(F.col("was") != F.col("label")).isEmpty():
            return labels.select("id", "label")
        labels = labels.select("id", "label")


def near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    miss: float = 1e-6,
) -> DataFrame:
    """Component of each document under "shingle sets reach ``similarity``".

    Returns ``(id_col, n_shingles, component_id)`` for every row, where
    ``component_id`` is the smallest id reachable.  NULL, empty and blank
    texts have no shingles and are linked with nothing; a text shorter than
    ``words`` words is one shingle.  A repeated row gets the same answer as
    its twin.  Rows with a NULL id stay alone and get a NULL component.
    """
    spark: SparkSession = df.sparkSession
    shared_dir(spark)
    docs = df.select(ref(id_col).alias("id"), ref(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    least, percent = least_matches(similarity, miss), round(similarity * 100)
    signed = docs.mapInArrow(_signature_rows(words), f"id {kind}, n bigint, print binary, sign binary").checkpoint()
    known = signed.where("id is not null and n > 0")
    classes = known.groupBy("n", "print").agg(F.min("id").alias("id"), F.first("sign").alias("sign")).checkpoint()

    def band(k):
        return F.struct(F.lit(k).alias("band"), F.substring("sign", 4 * BAND_ROWS * k + 1, 4 * BAND_ROWS).alias("key"))

    members = classes.select("id", F.explode(F.array(*[band(k) for k in range(BANDS)])).alias("at")).select(
        "id", "at.band", F.xxhash64("at.band", "at.key").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("size")).where("size > 1")
    shared = members.join(buckets, "bucket").checkpoint()

    signs = classes.select("id", "sign")
    first = shared.where("id != head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    first = (
        first.join(signs.select(F.col("id").alias("a"), F.col("sign").alias("sa")), "a")
        .join(signs.select(F.col("id").alias("b"), F.col("sign").alias("sb")), "b")
        .mapInPandas(_pair_filter(least), f"a {kind}, b {kind}")
        .checkpoint()
    )
    links = _verified(docs, first, words, percent).checkpoint()

    label = F.coalesce("label", "id").alias("label")
    labelled = shared.join(components(links), "id", "left").select("id", "bucket", "band", "size", label)
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo != hi")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    rest = labelled.join(mixed.select("bucket"), "bucket", "left_semi").checkpoint()
    joined = (
        rest.join(signs, "id")
        .join(_sets(docs, rest.select("id"), words), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .withColumn("task", F.col("first") * blocks + F.col("second"))
        .drop("size", "other")
        .repartition("bucket", "task")
        .sortWithinPartitions("bucket", "task")
        .mapInPandas(_block_links(least, percent), f"a {kind}, b {kind}")
        .checkpoint()
    )
    twins = known.join(classes.select("n", "print", F.col("id").alias("twin")), ["n", "print"]).select("id", "twin")
    found = components(links.union(joined))
    placed = (
        twins.join(found.withColumnRenamed("id", "twin"), "twin", "left")
        .groupBy("id")
        .agg(F.min(F.coalesce("label", "twin")).alias("label"))
    )
    return signed.join(placed, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("label", "id").alias("component_id")
    )


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of each document over four-word shingles."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
