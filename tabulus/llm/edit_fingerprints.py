"""Fingerprints that stay close when a text is edited.

A shared random walk carries each text into a longer sequence: at every tick
the walk repeats the present character and then, by a coin that depends only
on the tick and the character, stays or moves on.  After an insertion or a
deletion two walks soon stand on the same character again, so texts at a small
edit distance become sequences that differ in few places (Hamming distance).

A fingerprint samples ``SLOTS`` ticks of that sequence.  Each slot picks one of
the text's own ticks evenly, and texts of nearly the same length mostly pick
the same ones.  The share of equal slots estimates how much of the two texts
agrees.  Groups of slots serve as band keys, which find the candidates among
all texts; every candidate is then verified on whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulus.functions.columns import ref
from tabulus.llm.batches import sorted_groups
from tabulus.llm.near_duplicates import components
from tabulus.session import shared_dir

SLOTS = 128
BAND_SLOTS = 3
BANDS = 16
WINDOW = 4
TICKS = 1024
CELLS = 1 << 21
BLOCK = 1000

_rng = np.random.default_rng(20110613)


def _rest_table() -> np.ndarray:
    """Ticks that a walk spends on a character, by character class and tick.

    The coins repeat after ``TICKS`` ticks.
    """
    moves = _rng.random((256, TICKS)) < 0.5
    moves[:, 0] = True
    rest = np.zeros((256, TICKS), np.int64)
    ahead = np.zeros(256, np.int64)
    for tick in [*range(TICKS), *range(TICKS)][::-1]:
        ahead = np.where(moves[:, tick], 1, ahead + 1)
        rest[:, tick] = ahead
    return rest.ravel()


def _pick_table() -> np.ndarray:
    """For each slot, the ticks at which its pick changes as a text grows.

    The slot's pick among ``n`` ticks is the last entry up to ``n``.  Tick ``n``
    replaces the pick with probability ``1 / n``, which makes every pick even.
    """
    picks = [np.ones(SLOTS)]
    while picks[-1].min() < 2.0**45:
        picks.append(np.floor(picks[-1] / (1 - _rng.random(SLOTS))) + 1)
    return np.array(picks).T


_REST = _rest_table()
_PICKS = _pick_table()
_MIX = _rng.integers(1, 1 << 31, WINDOW, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def characters(text: str | None) -> np.ndarray:
    """Code points of a text; NULL reads as empty."""
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def walk_ends(texts: list[np.ndarray]) -> np.ndarray:
    """``[character, text]``: the tick at which each walk leaves each character."""
    steps = np.zeros((len(texts), max(map(len, texts))), np.int64)
    for row, text in zip(steps, texts):
        row[: len(text)] = (text * np.uint32(0x9E3779B1)) >> np.uint32(24)
    steps = np.ascontiguousarray((steps * TICKS).T)
    tick = np.zeros(len(texts), np.int64)
    for row in steps:
        row += tick & (TICKS - 1)
        tick += _REST[row]
        row[:] = tick
    return steps


def sampled(text: np.ndarray, ends: np.ndarray) -> bytes:
    """One byte per slot for the characters at the slot's tick; never 0."""
    ticks = _PICKS[np.arange(SLOTS), (_PICKS <= ends[-1]).sum(axis=1) - 1] - 1
    at = np.searchsorted(ends, ticks, side="right")
    padded = np.concatenate([text, np.zeros(WINDOW, np.uint32)])
    seen = np.zeros(SLOTS, np.uint32)
    for k in range(WINDOW):
        seen = (seen ^ padded[at + k]) * _MIX[k]
        seen ^= seen >> np.uint32(15)
    return (seen % np.uint32(255) + 1).astype(np.uint8).tobytes()


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """Fingerprint of each text; an empty one is all zeros.

    Walks of texts of similar length advance together.
    """
    found = [bytes(SLOTS)] * len(texts)
    lengths = np.array([len(t or "") for t in texts])
    order = [k for k in np.argsort(lengths, kind="stable").tolist() if lengths[k]]
    while order:
        many = max(1, CELLS // int(lengths[order[-1]]))
        group, order = order[-many:], order[:-many]
        codes = [characters(texts[k]) for k in group]
        ends = walk_ends(codes)
        for k, text, column in zip(group, codes, np.ascontiguousarray(ends.T)):
            found[k] = sampled(text, column[: len(text)])
    return found


@F.pandas_udf(T.BinaryType())
def edit_fingerprint(text: pd.Series) -> pd.Series:
    """Column of fingerprints; equal texts get equal ones."""
    return pd.Series(fingerprints(text.tolist()), dtype=object)


def _slots(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), SLOTS)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal slots of two fingerprint columns, from 0 to 1."""
    return pd.Series((_slots(a) == _slots(b)).mean(axis=1))


def _block_links(least: float):
    """Links between the two blocks of each task that join different groups."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in sorted_groups(batches, ["bucket", "task"]):
            slots, ids, block = _slots(rows["fingerprint"]), rows["id"].to_numpy(), rows["block"].to_numpy()
            labels = np.unique(rows["label"].to_numpy(), return_inverse=True)[1]
            first, second = rows["first"].iloc[0], rows["second"].iloc[0]
            right = np.flatnonzero(block == second)
            a, b = [], []
            for k in np.flatnonzero(block == first):
                other = right[labels[right] != labels[k]]
                for j in other[(slots[other] == slots[k]).mean(axis=1) >= least]:
                    if labels[j] != labels[k]:
                        a.append(ids[k])
                        b.append(ids[j])
                        labels[labels == labels[j]] = labels[k]
            if a:
                yield pd.DataFrame({"a": a, "b": b})

    return run


def edit_groups(prints: DataFrame, id_col: str = "doc_id", print_col: str = "fingerprint", least: float = 0.8) -> DataFrame:
    """``(id_col, group_id)``: the smallest id reachable over fingerprints alike by ``least``.

    Texts alike by 0.8 share one of the 16 bands with a probability of 0.99999.
    Each member of a band is first verified against the band's smallest id;
    members of bands that still hold several groups are then compared with
    each other in bounded blocks, and only links between groups leave a task.
    Rows with a NULL id are left out; a repeated id with different texts joins
    their groups.
    """
    shared_dir(prints.sparkSession)
    known = prints.where(ref(id_col).isNotNull()).select(ref(id_col).alias("id"), ref(print_col).alias("fingerprint"))
    kind = known.schema["id"].dataType.simpleString()
    classes = known.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()

    def band(k):
        return F.xxhash64(F.lit(k), F.substring("fingerprint", BAND_SLOTS * k + 1, BAND_SLOTS))

    members = classes.select("id", F.explode(F.array(*[band(k) for k in range(BANDS)])).alias("bucket"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    buckets = members.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("size")).where("size > 1")
    shared = members.join(buckets.withColumn("blocks", blocks), "bucket").checkpoint()

    # A head that many texts share is copied, so that no join key is hot.
    part = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("part")
    pairs = shared.where("id != head").groupBy("head", "id").agg(F.max("blocks").alias("blocks")).select("head", "id", part)
    copies = shared.groupBy("head").agg(F.max("blocks").alias("blocks"))
    firsts = classes.select(F.col("id").alias("head"), F.col("fingerprint").alias("first")).join(copies, "head")
    firsts = firsts.select("head", "first", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    links = (
        pairs.join(classes, "id")
        .join(firsts, ["head", "part"])
        .where(likeness("first", "fingerprint") >= least)
        .groupBy("id")
        .agg(F.collect_set("head").alias("heads"))
    )
    # One link per text, to its smallest head, and one between heads that share a text.
    links = (
        links.select(F.array_min("heads").alias("a"), F.explode(F.array_append("heads", F.col("id"))).alias("b"))
        .where("a != b")
        .distinct()
        .checkpoint()
    )

    labelled = shared.join(components(links), "id", "left").select("id", "bucket", "blocks", F.coalesce("label", "id").alias("label"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo != hi")
    joined = (
        labelled.join(mixed.select("bucket"), "bucket", "left_semi")
        .join(classes, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .withColumn("task", F.col("first") * F.col("blocks") + F.col("second"))
        .select("bucket", "task", "first", "second", "block", "id", "label", "fingerprint")
        .repartition("bucket", "task")
        .sortWithinPartitions("bucket", "task")
        .mapInPandas(_block_links(least), f"a {kind}, b {kind}")
        .checkpoint()
    )
    same = known.join(classes.withColumnRenamed("id", "twin"), "fingerprint").select("id", "twin").distinct()
    found = components(links.union(joined).union(same.where("id != twin").select(F.col("twin").alias("a"), F.col("id").alias("b"))))
    return known.select("id").distinct().join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("label", "id").alias("group_id")
    )
