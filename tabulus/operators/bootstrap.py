"""Bands around a fitted line that hold even where the spread changes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double, ref
from tabulus.session import literal_table

BLOCKS = 10_000
DRAWS = 2_000


def line_band(
    df: DataFrame, x: str, y: str, keys: Sequence[str], points: int = 100, level: float = 0.95, seed: int = 123
) -> DataFrame:
    """The least-squares line of ``y`` on ``x`` with a bootstrapped band.

    Rows are dealt at random into ``BLOCKS`` blocks, and one aggregate reads the
    sums of each.  Drawing blocks with replacement then varies the line as
    drawing rows does, to about ``sqrt(2 / BLOCKS)`` of its spread, and costs the
    same for any number of rows.  Rows equal in ``keys``, ``x`` and ``y`` are
    numbered, so that copies fall into different blocks.

    Returns ``(point, x, yhat, low, high)`` at even steps from the smallest to the
    largest ``x``; the fitted columns are NULL if ``x`` is constant, and there are
    no rows without data.
    """
    xv, yv = clean_double(df, x), clean_double(df, y)
    rows = df.where(xv.isNotNull() & yv.isNotNull()).groupBy(*[ref(k).alias(k) for k in keys], xv.alias("_x"), yv.alias("_y"))
    rows = rows.agg(F.count(F.lit(1)).alias("_m")).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_m"))))
    ends = rows.agg(F.min("_x"), F.max("_x"), F.avg("_x"), F.avg("_y")).first()
    if ends[0] is None:
        return literal_table(df.sparkSession, [], "point int, x double, yhat double, low double, high double")
    grid = np.linspace(ends[0], ends[1], points)
    # Sums around the means keep their digits.
    a, b = F.col("_x") - ends[2], F.col("_y") - ends[3]
    block = F.pmod(F.xxhash64(F.lit(seed), *[ref(k) for k in keys], "_x", "_y", "_copy"), F.lit(BLOCKS))
    sums = rows.groupBy(block).agg(F.count(F.lit(1)), F.sum(a), F.sum(b), F.sum(a * a), F.sum(a * b)).collect()
    sums = np.array([list(r)[1:] for r in sorted(sums)], float)

    def lines(total: np.ndarray) -> np.ndarray:
        """The line over the grid for each row of summed blocks."""
        n, sa, sb, saa, sab = total.T[:, :, None]
        spread = saa - sa * sa / n
        slope = np.where(spread > 1e-12 * saa, (sab - sa * sb / n) / np.where(spread > 0, spread, 1), 0.0)
        return ends[3] + sb / n + slope * (grid - ends[2] - sa / n)

    if ends[0] == ends[1]:
        fitted = [(k + 1, float(v), None, None, None) for k, v in enumerate(grid)]
    else:
        rng = np.random.default_rng(seed)
        drawn = [rng.multinomial(len(sums), np.full(len(sums), 1 / len(sums)), size=100) @ sums for _ in range(DRAWS // 100)]
        low, high = np.quantile(lines(np.concatenate(drawn)), [(1 - level) / 2, (1 + level) / 2], axis=0)
        fitted = [(k + 1, *map(float, v)) for k, v in enumerate(zip(grid, lines(sums.sum(axis=0, keepdims=True))[0], low, high))]
    return literal_table(df.sparkSession, fitted, "point int, x double, yhat double, low double, high double")
