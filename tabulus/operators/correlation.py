"""Pairwise Pearson correlations, their t statistics and subset matrices.

All pairs of all columns come from one aggregate: for each unordered pair the
``regr_*`` aggregates see only rows where both values are present, which is
exactly the pairwise-complete convention.  A constant column gives NULL, not
an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double
from tabulus.session import literal_table


def _clip(r: Column) -> Column:
    """Clamp rounding spill-over to [-1, 1]; NULL stays NULL (``greatest``
    and ``least`` would otherwise skip it)."""
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: correlation over rows where both are present; NULL when
    either is constant there or fewer than two rows remain."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    denom = F.sqrt(sxx * syy)
    return _clip(F.try_divide(sxy, F.when(denom > 0, denom)))


def pair_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x, y, i, j, n, r)`` for every ordered pair, diagonal included.

    ``i`` and ``j`` are the positions of ``x`` and ``y`` in ``cols``.  Each
    row is stacked once per unordered pair with both values present and the
    pairs are aggregated by key, so the aggregate keeps a few buffer fields
    per group and stays in generated code however many columns there are;
    map-side combining leaves one partial row per pair and task to shuffle.
    The mirror rows reuse each unordered pair.
    """
    cols = list(cols)
    vals = [clean_double(df, c) for c in cols]
    stacked = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            stacked.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), vals[i].alias("a"), vals[j].alias("b")))
    pairs = (
        df.select(F.explode(F.array(*stacked)).alias("_p"))
        .select("_p.*")
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("i", "j")
        .agg(F.count(F.lit(1)).alias("n"), pearson(F.col("a"), F.col("b")).alias("r"))
    )
    names = literal_table(
        df.sparkSession,
        [(i, j, cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))],
        "i int, j int, x string, y string",
    )
    upper = names.join(pairs, ["i", "j"], "left").select(
        "x", "y", "i", "j", F.coalesce("n", F.lit(0)).alias("n"), "r"
    )
    fields = ["x", "y", "i", "j", "n", "r"]
    same = F.struct(*[F.col(f).alias(f) for f in fields])
    mirror = F.struct(
        F.col("y").alias("x"), F.col("x").alias("y"), F.col("j").alias("i"), F.col("i").alias("j"), F.col("n").alias("n"), F.col("r").alias("r")
    )
    both = F.when(F.col("i") == F.col("j"), F.array(same)).otherwise(F.array(same, mirror))
    return upper.select(F.explode(both).alias("_e")).select("_e.*")


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair ``(x, y, n, r)``, diagonal included."""
    return pair_stats(df, cols).select("x", "y", "n", "r")


def t_statistic(r: Column, n: Column) -> Column:
    """``r * sqrt(n - 2) / sqrt(1 - r^2)``; NULL when undefined."""
    ok = r.isNotNull() & (n >= 3) & (F.abs(r) < 1)
    return F.when(ok, r * F.sqrt((n - 2).cast("double")) / F.sqrt(F.lit(1.0) - r * r))


def corr_t_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per unordered pair (x before y in ``cols``) with n, r and t."""
    p = pair_stats(df, cols).where(F.col("i") < F.col("j"))
    return p.select("x", "y", "n", "r", t_statistic(F.col("r"), F.col("n")).alias("t"))


def subset_correlations(df: DataFrame, cols: Sequence[str], min_size: int = 2, pairs: DataFrame | None = None) -> DataFrame:
    """Correlation entries for every subset of at least ``min_size`` columns.

    The pairwise matrix is computed once; each subset then takes the entries of
    its own columns.  Subsets are named by their members joined with ',' in
    ``cols`` order.  There are ``2^p - p - 1`` of them, numbered by Spark over
    many tasks; each number's bits say which columns belong.
    ``pairs`` may pass an already computed :func:`pair_stats` table of ``cols``.
    """
    cols = list(cols)
    pairs = pair_stats(df, cols) if pairs is None else pairs
    names = F.array(*[F.lit(c) for c in cols])
    places = F.array(*[F.lit(k) for k in range(len(cols))])
    subsets = df.sparkSession.range(1 << len(cols)).where(F.bit_count("id") >= min_size)
    members = subsets.select(F.filter(places, lambda k: F.getbit("id", k) == 1).alias("_members"))
    entries = members.select("_members", F.explode("_members").alias("i")).select("_members", "i", F.explode("_members").alias("j"))
    # One row per pair of columns, whatever the size of the table.
    found = entries.join(F.broadcast(pairs.select("i", "j", "x", "y", "r")), ["i", "j"])
    return found.select(
        F.array_join(F.transform("_members", lambda k: names[k]), ",").alias("subset"),
        F.size("_members").alias("size"),
        "x",
        "y",
        "r",
    )
