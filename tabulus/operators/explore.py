"""The tables behind exploratory figures, computed over all rows.

Nothing is drawn and nothing is sampled: each figure's data is an aggregate
whose size depends on the number of columns, bins, levels or grid points,
never on the number of rows.  Edges and bandwidths are fitted first (a few
numbers per column) and applied as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double
from tabulus.operators.quantiles import COLUMN, PROB, VALUE, exact_quantiles, long_values
from tabulus.session import literal_table


# ---------------------------------------------------------------- bins


def bin_range(lo: float | None, hi: float | None) -> tuple[float, float] | None:
    """Histogram span: the data range, or value +/- 0.5 for a constant."""
    if lo is None or hi is None:
        return None
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def edges(lo: float, hi: float, bins: int) -> list[float]:
    """``bins + 1`` edges ``lo + i * w``; the last is exactly ``hi``."""
    w = (hi - lo) / bins
    return [lo + i * w for i in range(bins)] + [hi]


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based bin of ``x``: bins are half-open ``[e(i-1), e(i))`` except the
    last, which includes ``hi``.  NULL outside ``[lo, hi]`` or for NULL.

    The bin is one plus the number of interior edges at or below ``x``, so a
    value on an edge lands in the bin that edge starts, exactly as the edges
    are defined, and the expression is a short sum of comparisons.
    """
    e = edges(lo, hi, bins)
    count = F.lit(1)
    for edge in e[1:-1]:
        count = count + (x >= F.lit(float(edge))).cast("int")
    return F.when((x >= F.lit(float(lo))) & (x <= F.lit(float(hi))), count)


def _raw_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    aggs = []
    for i, c in enumerate(cols):
        v = clean_double(df, c)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    return {c: (r[f"lo{i}"], r[f"hi{i}"]) for i, c in enumerate(cols)}


def _ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    return {c: bin_range(lo, hi) for c, (lo, hi) in _raw_ranges(df, cols).items()}


def _grid(df: DataFrame, spans: dict[str, tuple[float, float] | None], bins: int) -> DataFrame:
    rows = []
    for c, span in spans.items():
        if span is None:
            continue
        e = edges(span[0], span[1], bins)
        rows += [(c, i + 1, e[i], e[i + 1]) for i in range(bins)]
    return literal_table(df.sparkSession, rows, "column_name string, bin int, lower double, upper double")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10, shared: bool = False) -> DataFrame:
    """``(column_name, bin, lower, upper, count)`` with empty bins included.

    Each column spans its own range, or with ``shared`` all columns use the
    range of their values together so the edges are identical.
    """
    cols = list(cols)
    if shared:
        raw = [r for r in _raw_ranges(df, cols).values() if r[0] is not None]
        span = bin_range(min(r[0] for r in raw), max(r[1] for r in raw)) if raw else None
        spans = {c: span for c in cols}
    else:
        spans = _ranges(df, cols)
    parts = []
    for c in cols:
        if spans[c] is None:
            continue
        lo, hi = spans[c]
        parts.append(F.struct(F.lit(c).alias(COLUMN), bin_index(clean_double(df, c), lo, hi, bins).alias("bin")))
    grid = _grid(df, spans, bins)
    if not parts:
        return grid.withColumn("count", F.lit(0).cast("long"))
    counts = (
        df.select(F.explode(F.array(*parts)).alias("_b"))
        .select("_b.*")
        .where(F.col("bin").isNotNull())
        .groupBy(COLUMN, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grid.join(counts, [COLUMN, "bin"], "left").select(
        COLUMN, "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


# ---------------------------------------------------------------- box


def box_stats(df: DataFrame, cols: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, inclusive whiskers at ``whisker * IQR`` and the counts beyond them."""
    cols = list(cols)
    found = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    # Three numbers per column: as constants they need no join with the rows.
    q = literal_table(df.sparkSession, [tuple(r) for r in found.select(COLUMN, PROB, VALUE).collect()], f"{COLUMN} string, {PROB} double, {VALUE} double")
    wide = q.groupBy(COLUMN).agg(
        *[F.first(F.when(F.col(PROB) == p, F.col(VALUE)), ignorenulls=True).alias(n)
          for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    ).withColumns(
        {
            "_flo": F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1")),
            "_fhi": F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1")),
        }
    )
    long = long_values(df, cols).where(F.col(VALUE).isNotNull())
    v = F.col(VALUE)
    fences = {r[COLUMN]: (r["_flo"], r["_fhi"]) for r in wide.collect()}
    low, high = (F.create_map(*[F.lit(x) for c in cols for x in (c, fences[c][k])])[F.col(COLUMN)] for k in (0, 1))
    tails = long.select(COLUMN, VALUE, low.alias("_flo"), high.alias("_fhi")).groupBy(COLUMN).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= F.col("_flo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_fhi"), v)).alias("whisker_high"),
        F.count_if(v < F.col("_flo")).alias("n_low"),
        F.count_if(v > F.col("_fhi")).alias("n_high"),
    )
    out = wide.join(tails, COLUMN, "left")
    return out.select(
        COLUMN,
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.coalesce("n_low", F.lit(0)).cast("long").alias("n_low"),
        F.coalesce("n_high", F.lit(0)).cast("long").alias("n_high"),
    )


# ---------------------------------------------------------------- density


def kde_grid(df: DataFrame, col: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points.

    Bandwidth ``h = stddev_samp * n^(-1/5)``; the grid runs from ``cut``
    bandwidths below the minimum to ``cut`` above the maximum.  Values are
    first counted per distinct value (map-side combined), then each distinct
    value adds its weighted kernel to every grid point and the sums are
    grouped by point.
    """
    x = clean_double(df, col)
    s = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n = s["n"]
    spark = df.sparkSession
    schema = "point int, x double, density double"
    if not n or s["sd"] is None or s["sd"] == 0:
        return literal_table(spark, [], schema)
    h = s["sd"] * n ** (-0.2)
    lo, hi = s["lo"] - cut * h, s["hi"] + cut * h
    step = (hi - lo) / (points - 1)
    grid = [lo + i * step for i in range(points)]
    grid[-1] = hi
    counts = df.select(x.alias("_x")).where(F.col("_x").isNotNull()).groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    points = F.array(*[F.lit(g) for g in grid])
    spread = counts.select("_x", "_c", F.posexplode(points).alias("_i", "_g"))
    z = (F.col("_g") - F.col("_x")) / F.lit(h)
    sums = spread.groupBy("_i", "_g").agg(F.sum(F.col("_c") * F.exp(-(z * z) / 2.0)).alias("_d"))
    return sums.select(
        (F.col("_i") + 1).cast("int").alias("point"), F.col("_g").alias("x"), (F.col("_d") * F.lit(norm)).alias("density")
    )


# ---------------------------------------------------------------- pairs


def feature_pairs(kinds: DataFrame, pairs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair of distinct columns with both kinds, the flags
    ``is_unique`` (x precedes y) and ``is_cat_quant``, and pairwise n and r.

    ``kinds`` is the classify_features table, ``pairs`` the pair_stats table.
    """
    kx = kinds.select(F.col("feature").alias("x"), F.col("kind").alias("kind_x"))
    ky = kinds.select(F.col("feature").alias("y"), F.col("kind").alias("kind_y"))
    p = pairs.where(F.col("i") != F.col("j")).join(kx, "x").join(ky, "y")
    return p.select(
        "x",
        "y",
        "kind_x",
        "kind_y",
        (F.col("i") < F.col("j")).alias("is_unique"),
        ((F.col("kind_x") == "categorical") & (F.col("kind_y") == "quantitative")).alias("is_cat_quant"),
        "n",
        "r",
    )


def _pair_rows(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Stack ``(cat, quant, x, y)`` for each (categorical, quantitative) pair."""
    entries = [
        F.struct(F.lit(c).alias("cat"), F.lit(q).alias("quant"), clean_double(df, c).alias("x"), clean_double(df, q).alias("y"))
        for c, q in pairs
    ]
    return df.select(F.explode(F.array(*entries)).alias("_p")).select("_p.*")


def pair_level_stats(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (cat, quant, level): count, mean, min, max of the quantitative values."""
    rows = _pair_rows(df, pairs).where(F.col("x").isNotNull())
    return rows.groupBy("cat", "quant", F.col("x").alias("level")).agg(
        F.count("y").alias("n"), F.avg("y").alias("mean"), F.min("y").alias("min"), F.max("y").alias("max")
    )


def pair_regressions(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per pair: line of quant on cat and the terms of its 95% band
    ``yhat +/- 1.96 * s * sqrt(1/n + (x - xbar)^2 / sxx)``."""
    rows = _pair_rows(df, pairs)
    x, y = F.col("x"), F.col("y")
    agg = rows.groupBy("cat", "quant").agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("xbar"),
        F.regr_avgy(y, x).alias("ybar"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    sse = F.when(slope.isNotNull(), F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)))
    return agg.select(
        "cat",
        "quant",
        "n",
        slope.alias("slope"),
        (F.col("ybar") - slope * F.col("xbar")).alias("intercept"),
        "xbar",
        "sxx",
        F.when(F.col("n") >= 3, F.sqrt(sse / (F.col("n") - 2))).alias("s"),
    )


def pair_joint(df: DataFrame, pairs: Sequence[tuple[str, str]], y_bins: int = 10) -> DataFrame:
    """Joint distribution of each (cat, quant) pair: counts per (level, y bin)
    cell with both marginals, the share of the pair's rows, the y-density per
    cell and the fitted line at each level.

    ``section`` is 'joint', 'x_marginal' or 'y_marginal'; the marginal rows
    leave the other axis NULL.  Cells and marginals come from one grouping-sets
    aggregate.
    """
    quants = sorted({q for _, q in pairs})
    spans = _ranges(df, quants)
    rows = _pair_rows(df, pairs).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    binned = None
    for q in quants:
        if spans[q] is None:
            continue
        lo, hi = spans[q]
        b = bin_index(F.col("y"), lo, hi, y_bins)
        binned = F.when(F.col("quant") == q, b) if binned is None else binned.when(F.col("quant") == q, b)
    rows = rows.withColumn("y_bin", binned if binned is not None else F.lit(None).cast("int"))
    cube = rows.groupingSets(
        [["cat", "quant", "x", "y_bin"], ["cat", "quant", "x"], ["cat", "quant", "y_bin"]],
        "cat",
        "quant",
        "x",
        "y_bin",
    ).agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_g"))
    totals = rows.groupBy("cat", "quant").agg(F.count(F.lit(1)).alias("_total"))
    fits = pair_regressions(df, pairs).select("cat", "quant", "slope", "intercept")
    width = None
    for q in quants:
        if spans[q] is None:
            continue
        w = (spans[q][1] - spans[q][0]) / y_bins
        width = F.when(F.col("quant") == q, F.lit(w)) if width is None else width.when(F.col("quant") == q, F.lit(w))
    out = cube.join(totals, ["cat", "quant"]).join(fits, ["cat", "quant"], "left")
    section = F.when(F.col("_g") == 0, "joint").when(F.col("_g") == 1, "x_marginal").otherwise("y_marginal")
    share = F.col("count") / F.col("_total")
    return out.select(
        "cat",
        "quant",
        section.alias("section"),
        F.col("x").alias("level"),
        "y_bin",
        "count",
        share.alias("share"),
        F.when(F.col("y_bin").isNotNull(), share / (width if width is not None else F.lit(None))).alias("density"),
        F.when(F.col("x").isNotNull(), F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"),
    )


def pair_grid(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Binned counts for every pair with x at or after y in ``cols``.

    Each column is binned once over its own range; rows are then stacked
    per pair and counted per ``(x, y, x_bin, y_bin)``.  The diagonal holds
    each column's histogram; only non-empty cells appear.
    """
    cols = list(cols)
    spans = _ranges(df, cols)
    binned = df.select(
        *[
            (bin_index(clean_double(df, c), *spans[c], bins) if spans[c] else F.lit(None).cast("int")).alias(f"_b{i}")
            for i, c in enumerate(cols)
        ]
    )
    entries = []
    for i, a in enumerate(cols):
        for j in range(i + 1):
            entries.append(
                F.struct(F.lit(a).alias("x"), F.lit(cols[j]).alias("y"), F.col(f"_b{i}").alias("x_bin"), F.col(f"_b{j}").alias("y_bin"))
            )
    stacked = binned.select(F.explode(F.array(*entries)).alias("_p")).select("_p.*")
    return (
        stacked.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("x", "y", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def residual_profile(df: DataFrame, axis: str, residual: Column, bins: int = 20) -> DataFrame:
    """Residual spread per bin of ``axis``: n, mean and sample std; non-empty bins only."""
    span = _ranges(df, [axis])[axis]
    spark = df.sparkSession
    if span is None:
        return literal_table(spark, [], "bin int, lower double, upper double, n bigint, mean_residual double, std_residual double")
    lo, hi = span
    e = edges(lo, hi, bins)
    arr = F.array(*[F.lit(v) for v in e])
    b = bin_index(clean_double(df, axis), lo, hi, bins)
    rows = df.select(b.alias("bin"), residual.alias("_r")).where(F.col("bin").isNotNull() & F.col("_r").isNotNull())
    agg = rows.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_r").alias("mean_residual"), F.stddev_samp("_r").alias("std_residual")
    )
    return agg.select(
        "bin", F.get(arr, F.col("bin") - 1).alias("lower"), F.get(arr, F.col("bin")).alias("upper"), "n", "mean_residual", "std_residual"
    )
