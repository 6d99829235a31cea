"""Repeatable train / validate / test splits with exact sizes.

Rows are put in a fixed pseudo-random order by a seeded 64-bit hash of their
key columns, with the keys themselves breaking hash ties; the first ranks go to
the first split, the next ones to the second and the rest to the last.  The
order depends only on the seed and the row content, so reruns and any
repartitioning of the input give the same assignment.  Rows equal in every key
column must be copies of each other; copies are interchangeable, so which copy
lands on which side of a cut does not change the result.

Ranking is done without a global sort or a one-partition window:

1. The hash's top ``bucket_bits`` bits cut the order into contiguous buckets.
   One partially aggregated count per (stratum, bucket) gives every bucket its
   offset in the order; that table is tiny (strata x 2**bucket_bits rows).
2. A bucket lying wholly inside one split labels all its rows at once through
   a join with the bucket table, with no shuffle of the rows themselves.
3. Only the few buckets holding a cut (at most two per stratum) are ranked row
   by row, cut again by the next hash bits into sub-buckets with offsets of
   their own so each ranking window stays small.  Copies are counted first, so
   even a group of copies holding a large share of the table is one row in
   that window; when such a group straddles a cut its copies are regenerated
   in bounded chunks with the exact number for each side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulus.functions.columns import quote, ref
from tabulus.session import literal_table, materialize_small
from tabulus.operators.quantiles import _null_safe_join

_H, _B, _S, _CNT, _OFF, _N, _M = "_h", "_bkt", "_sub", "_cnt", "_off", "_n", "_m"
_CHUNK = 10000
LEVEL_BITS = 12


def _unique(names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(names))


def seeded_hash(keys: Sequence[str], seed: int) -> Column:
    """64-bit hash of the seed and the key columns."""
    return F.xxhash64(F.lit(int(seed)), *[ref(k) for k in keys])


def sequential_sizes(n: Column, fractions: Sequence[float]) -> list[Column]:
    """Sizes of the leading splits: each takes ``ceil(f * rest)`` of what is left.

    Computed in double arithmetic like the usual split helpers, so 0.2 and 0.3
    of 244 rows give 49 and 59.
    """
    sizes = []
    remaining = n
    for f in fractions:
        size = F.ceil(F.lit(float(f)) * remaining.cast("double")).cast("long")
        sizes.append(size)
        remaining = remaining - size
    return sizes


def split_sizes(n: int, fractions: Sequence[float]) -> list[int]:
    """Python twin of :func:`sequential_sizes`, for callers and tests."""
    out = []
    remaining = n
    for f in fractions:
        s = math.ceil(float(f) * remaining)
        out.append(s)
        remaining -= s
    return out + [remaining]


def _label_for(start: Column, end: Column, bounds: list[Column], names: Sequence[str]) -> Column:
    """Name of the split holding all ranks in ``[start, end)``, or NULL if it straddles a cut."""
    expr = None
    lows = [F.lit(0).cast("long")] + bounds
    highs = bounds + [None]
    for name, lo, hi in zip(names, lows, highs):
        inside = start >= lo if hi is None else (start >= lo) & (end <= hi)
        expr = F.when(inside, F.lit(name)) if expr is None else expr.when(inside, F.lit(name))
    return expr


def _overlap(start: Column, end: Column, lo: Column, hi: Column | None) -> Column:
    top = end if hi is None else F.least(end, hi)
    return F.greatest(top - F.greatest(start, lo), F.lit(0).cast("long"))


def rank_split(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    cut_sizes,
    seed: int = 123,
    by: Sequence[str] = (),
    bucket_bits: int = 14,
    out_col: str = "split",
    sub_bits: int | None = None,
) -> DataFrame:
    """Assign each row of ``df`` to one of ``names`` by its seeded rank.

    ``cut_sizes(n_col, table)`` returns the sizes of all splits but the last
    as columns over a per-stratum table holding ``_n`` (rows in the stratum)
    and the ``by`` columns.  The last split takes the rest.  ``sub_bits``
    fixes the number of sub-bucket bits inside cut buckets; by default it is
    chosen from the largest cut bucket.
    """
    by = list(by)
    cols = df.columns
    base = df.withColumn(_H, seeded_hash(keys, seed)).withColumn(_B, F.shiftright(F.col(_H), 64 - bucket_bits))

    buckets = base.groupBy(*by, _B).agg(F.count(F.lit(1)).alias(_CNT))
    stratum = Window.partitionBy(*by)
    before = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn(_N, F.sum(_CNT).over(stratum)).withColumn(
        _OFF, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).cast("long")
    )
    sizes = cut_sizes(F.col(_N), buckets)
    bound_cols = []
    acc = F.lit(0).cast("long")
    for i, s in enumerate(sizes):
        acc = acc + s
        buckets = buckets.withColumn(f"_c{i}", acc)
        bound_cols.append(f"_c{i}")
    bounds = [F.col(c) for c in bound_cols]
    buckets = buckets.withColumn(
        "_label", _label_for(F.col(_OFF), F.col(_OFF) + F.col(_CNT), bounds, names)
    ).select(*by, _B, _OFF, _CNT, "_label", *bound_cols)
    # Every branch below joins this table; save it once (strata x buckets rows).
    buckets = materialize_small(buckets)
    if sub_bits is None:
        # Sub-buckets only where a cut bucket is large: aim at about 2**16
        # rows per ranking window, read from the saved bucket counts.
        widest = buckets.where(F.col("_label").isNull()).agg(F.max(_CNT)).first()[0] or 0
        sub_bits = min(64 - bucket_bits, max(0, math.ceil(math.log2(max(widest, 1) / 65536.0))))
    buckets = buckets.drop(_CNT)

    located = _null_safe_join(base, buckets, [*by, _B])
    whole = located.where(F.col("_label").isNotNull()).select(*[ref(c) for c in cols], F.col("_label").alias(out_col))

    # Rows of the buckets that hold a cut: rank distinct contents.  The next
    # hash bits cut each such bucket into sub-buckets with offsets of their
    # own, so no ranking window holds more than about
    # n / 2**(bucket_bits + sub_bits) rows however large the table is.
    sub_of = F.shiftrightunsigned(F.shiftleft(F.col(_H), bucket_bits), 64 - sub_bits) if sub_bits else F.lit(0).cast("long")
    cut_rows = located.where(F.col("_label").isNull()).withColumn(_S, sub_of)
    group = _unique([*by, _B, _OFF, *bound_cols, _S, _H, *keys])
    contents = cut_rows.groupBy(*[ref(g) for g in group]).agg(
        F.count(F.lit(1)).alias(_M), F.first(F.struct(*[ref(c) for c in cols])).alias("_row")
    )
    if sub_bits:
        subs = contents.groupBy(*by, _B, _OFF, _S).agg(F.sum(_M).alias("_sm"))
        earlier = Window.partitionBy(*by, _B).orderBy(_S).rowsBetween(Window.unboundedPreceding, -1)
        subs = subs.withColumn("_soff", F.col(_OFF) + F.coalesce(F.sum("_sm").over(earlier), F.lit(0))).select(
            *by, _B, _S, "_soff"
        )
        contents = _null_safe_join(contents, subs, _unique([*by, _B, _S]))
    else:
        contents = contents.withColumn("_soff", F.col(_OFF))
    order = Window.partitionBy(*by, _B, _S).orderBy(_H, *[ref(k) for k in keys]).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_soff") + F.sum(_M).over(order)
    ranked = contents.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col(_M))
    ranked = ranked.withColumn("_clabel", _label_for(F.col("_start"), F.col("_end"), bounds, names))

    single = ranked.where(F.col("_clabel").isNotNull()).select(*[ref(g) for g in _unique([*by, _B, _H, *keys])], "_clabel")
    single_rows = _null_safe_join(cut_rows.select(*[ref(c) for c in cols], _B, _H), single, _unique([*by, _B, _H, *keys]))
    single_rows = single_rows.select(*[ref(c) for c in cols], F.col("_clabel").alias(out_col))

    # Copy groups that straddle a cut: regenerate the exact number per side.
    lows = [F.lit(0).cast("long")] + bounds
    highs = bounds + [None]
    shares = F.array(
        *[
            F.struct(F.lit(name).alias("name"), _overlap(F.col("_start"), F.col("_end"), lo, hi).alias("k"))
            for name, lo, hi in zip(names, lows, highs)
        ]
    )
    split_groups = ranked.where(F.col("_clabel").isNull()).select("_row", F.explode(shares).alias("_s"))
    split_groups = split_groups.where(F.col("_s.k") > 0)
    chunks = split_groups.select(
        "_row",
        F.col("_s.name").alias("_name"),
        F.col("_s.k").alias("_k"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_s.k") / F.lit(_CHUNK)).cast("long") - 1)).alias("_chunk"),
    ).repartition("_row", "_name", "_chunk")
    copies = chunks.select(
        "_row",
        "_name",
        F.explode(
            F.array_repeat(F.lit(1), F.least(F.lit(_CHUNK).cast("long"), F.col("_k") - F.col("_chunk") * _CHUNK).cast("int"))
        ).alias("_one"),
    ).select(*[F.col("_row")[c].alias(c) for c in cols], F.col("_name").alias(out_col))

    return whole.unionByName(single_rows).unionByName(copies)


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    fractions: Sequence[float] = (0.2, 0.3),
    names: Sequence[str] = ("test", "validate", "train"),
    seed: int = 123,
    by: Sequence[str] = (),
    bucket_bits: int = 14,
    out_col: str = "split",
) -> DataFrame:
    """Split with exact sizes taken one after another (per ``by`` group).

    With the defaults, test holds ``ceil(0.2 n)`` rows, validate
    ``ceil(0.3 (n - n_test))`` and train the rest: about 56/24/20.
    """
    if len(names) != len(fractions) + 1:
        raise ValueError("need one name per fraction plus one for the rest")
    return rank_split(
        df,
        keys,
        names,
        lambda n, _t: sequential_sizes(n, fractions),
        seed=seed,
        by=by,
        bucket_bits=bucket_bits,
        out_col=out_col,
    )


def train_test_split(df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = 123, **kw) -> DataFrame:
    return exact_split(df, keys, (test_size,), ("test", "train"), seed=seed, **kw)


def stratified_quotas(counts: dict, n_test: int) -> dict:
    """Test rows per stratum: floors of the proportional share, then the
    leftover rows one each by largest remainder, ties to the smaller value."""
    n = sum(counts.values())
    base = {c: (m * n_test) // n for c, m in counts.items()}
    rem = {c: (m * n_test) % n for c, m in counts.items()}
    left = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-rem[c], c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    stratum: str,
    test_size: float = 0.2,
    seed: int = 123,
    names: Sequence[str] = ("test", "train"),
    bucket_bits: int = 10,
    out_col: str = "split",
    min_rows: int = 2,
) -> DataFrame:
    """Train / test split that keeps each stratum's share.

    Overall ``n_test = ceil(test_size * n)``; quotas per stratum follow
    :func:`stratified_quotas`.  Only the per-stratum counts (one row per
    class) come to the driver.  A stratum of fewer than ``min_rows`` rows is an
    error; with 1 a single row goes wherever its quota puts it.
    """
    counts = {r[0]: r[1] for r in df.groupBy(ref(stratum)).count().collect()}
    if None in counts:
        raise ValueError(f"stratum column {stratum!r} has missing values")
    small = [c for c, m in counts.items() if m < min_rows]
    if small:
        raise ValueError(f"strata with fewer than {min_rows} rows cannot be split: {small[:5]}")
    n = sum(counts.values())
    quotas = stratified_quotas(counts, math.ceil(float(test_size) * n))
    spark = df.sparkSession
    quota_df = literal_table(
        spark, [(c, int(q)) for c, q in quotas.items()], f"{quote(stratum)} {df.schema[stratum].dataType.simpleString()}, _quota bigint"
    )

    def sizes(_n, table):
        return [F.col("_quota")]

    joined = _null_safe_join(df, quota_df, [stratum])
    # Carry the quota on every row: it is constant per stratum, so it groups
    # with the bucket counts.
    out = rank_split(
        joined,
        keys,
        names,
        lambda n, t: [F.col("_quota")],
        seed=seed,
        by=[stratum, "_quota"],
        bucket_bits=bucket_bits,
        out_col=out_col,
    )
    return out.drop("_quota")


def hash_split(
    df: DataFrame,
    keys: Sequence[str],
    shares: Sequence[tuple[str, float]] = (("test", 0.2), ("validate", 0.24), ("train", 0.56)),
    seed: int = 123,
    out_col: str = "split",
) -> DataFrame:
    """Shuffle-free split: each row's hash, read as a uniform number in
    [0, 1), falls into one share.  Sizes are approximate; copies share a side."""
    u = F.shiftrightunsigned(seeded_hash(keys, seed), 11).cast("double") / F.lit(float(1 << 53))
    expr = None
    acc = 0.0
    for i, (name, share) in enumerate(shares):
        acc += share
        if i == len(shares) - 1:
            expr = expr.otherwise(F.lit(name)) if expr is not None else F.lit(name)
        else:
            cond = u < F.lit(acc)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out_col, expr)


def take_sample(df: DataFrame, keys: Sequence[str], n: int, salt: int = 20240607) -> DataFrame:
    """``min(n, rows)`` rows in a salted hash order: a repeatable random sample.

    Planned as a distributed top-k: each task keeps its ``n`` best rows and
    one merge picks the overall ``n``.  The salt must differ from any split
    seed, or the sample would follow the split order.
    """
    return df.orderBy(seeded_hash(keys, salt), *[ref(k) for k in keys]).limit(int(n))


def sample_levels(df: DataFrame, col: str, keys: Sequence[str], size: int, seed: int = 123) -> DataFrame:
    """At most ``size`` random rows of every value of ``col``, the same on every run.

    Rows are ordered by a hash of ``keys``.  Counts of its leading bits tell how
    far the first ``size`` rows of each frequent value reach, so only about that
    many are sorted.
    """
    order = F.xxhash64(F.lit(seed), F.lit(col), *[F.col(k) for k in keys])
    level = F.col(col) + F.lit(0.0)  # one zero, not two
    placed = df.where(F.col(col).isNotNull()).withColumns({"level": level, "_order": order})
    part = F.shiftright("_order", 64 - LEVEL_BITS)
    earlier = Window.partitionBy("level").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    reach = (
        placed.groupBy("level", part.alias("_part"))
        .agg(F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .groupBy("level")
        .agg(F.sum("_n").alias("_n"), F.max(F.when(F.col("_before") < size, F.col("_part"))).alias("_last"))
        .where(F.col("_n") > size)
        .select("level", "_last")
    )
    # One row per value that has more than ``size`` rows.
    near = placed.join(F.broadcast(reach), "level", "left").where(F.col("_last").isNull() | (part <= F.col("_last")))
    first = Window.partitionBy("level").orderBy("_order", *keys)
    ranked = near.select(*placed.columns).withColumn("_place", F.row_number().over(first))
    return ranked.where(F.col("_place") <= size).drop("_order", "_place")
