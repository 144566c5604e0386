"""Stored series whose yearly changes move together.

Series are dealt into blocks of bounded size and every pair of blocks is one
task: matrix products give the sums of all its pairs over the months that both
series have.  A task returns only each series' best partners in the other
block, so what is shuffled and merged afterwards grows with series and blocks,
not with pairs of series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series of one block, about.
BLOCK_SERIES = 1_000
#: Below this share of variance in the mean square, sums lose digits and a pair is computed month by month.
FLAT = 1e-3
PAIRS_AT_ONCE = 20_000
FOUND = "series_id string, partner_id string, months bigint, correlation double"


def correlations(left: np.ndarray, right: np.ndarray, least_months: int) -> tuple[np.ndarray, np.ndarray]:
    """Common months and rounded correlation of every row of ``left`` with every row of ``right``.

    Rows are series, columns months, NaN where a series has none.  Pairs with
    too few common months, or of which one is constant over them, get -inf.
    """
    def parts(rows):
        there = ~np.isnan(rows)
        middle = np.nanmean(rows, axis=1, keepdims=True)
        spread = np.nanstd(rows, axis=1, keepdims=True)
        return there.astype(float), np.where(there, (rows - middle) / spread, 0.0)

    (has_a, a), (has_b, b) = parts(left), parts(right)
    months = has_a @ has_b.T
    n = np.maximum(months, 1)
    sum_a, sum_b, square_a, square_b = a @ has_b.T, has_a @ b.T, (a * a) @ has_b.T, has_a @ (b * b).T
    var_a, var_b = square_a - sum_a * sum_a / n, square_b - sum_b * sum_b / n
    enough = months >= least_months
    plain = enough & (var_a > FLAT * square_a) & (var_b > FLAT * square_b)
    result = np.full(months.shape, -np.inf)
    result[plain] = ((a @ b.T - sum_a * sum_b / n)[plain] / np.sqrt(var_a[plain] * var_b[plain]))
    i, j = np.nonzero(enough & ~plain)
    for at in range(0, len(i), PAIRS_AT_ONCE):
        rows, columns = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
        common = ~np.isnan(left[rows]) & ~np.isnan(right[columns])
        x, y = np.where(common, left[rows], np.nan), np.where(common, right[columns], np.nan)
        varied = (np.nanmax(x, axis=1) > np.nanmin(x, axis=1)) & (np.nanmax(y, axis=1) > np.nanmin(y, axis=1))
        x, y = x[varied], y[varied]
        x, y = x - np.nanmean(x, axis=1, keepdims=True), y - np.nanmean(y, axis=1, keepdims=True)
        result[rows[varied], columns[varied]] = np.nansum(x * y, axis=1) / np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return months, np.round(result, 6) + 0.0


def similar_series(panel: DataFrame, partners: int = 10, least_months: int = 36, block_series: int = BLOCK_SERIES) -> DataFrame:
    """Each series' ``partners`` most correlated others, by year_ratio over their common months.

    ``panel`` has series_id, month and year_ratio, at most one row per series
    and month.  Ratios are rounded to 6 decimals, as are correlations; NULL, NaN
    and infinite ratios are left out.  Equal correlations rank by partner_id.
    """
    ratio = F.round("year_ratio", 6)
    finite = panel.where(F.abs("year_ratio") < math.inf)
    number = (F.year("month") * 12 + F.month("month")).alias("month")
    series = (finite.groupBy("series_id").agg(F.collect_list(F.struct(number, ratio.alias("ratio"))).alias("points"))
              .select("series_id", F.col("points.month").alias("months"), F.col("points.ratio").alias("ratios"))
              .where((F.size("months") >= least_months) & (F.array_max("ratios") > F.array_min("ratios")))
              .checkpoint(eager=True))
    blocks = max(1, math.ceil(series.count() / block_series))
    block = F.pmod(F.xxhash64("series_id"), F.lit(blocks))
    dealt = series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("series_id", ignore_index=True)
        first, last = min(m.min() for m in rows["months"]), max(m.max() for m in rows["months"])
        grid = np.full((len(rows), last - first + 1), np.nan)
        for line, months, ratios in zip(grid, rows["months"], rows["ratios"], strict=True):
            line[months - first] = ratios
        ids, of = rows["series_id"].to_numpy(), rows["block"].to_numpy()
        low, high = np.flatnonzero(of == of.min()), np.flatnonzero(of == of.max())
        if rows["low"][0] != rows["high"][0] and of.min() == of.max():
            return pd.DataFrame({"series_id": [], "partner_id": [], "months": [], "correlation": []})
        months, found = correlations(grid[low], grid[high], least_months)
        if of.min() == of.max():
            np.fill_diagonal(found, -np.inf)
            sides = [(low, high, months, found)]
        else:
            sides = [(low, high, months, found), (high, low, months.T, found.T)]
        best = []
        for mine, others, months, found in sides:
            # Ids ascend, and a stable sort keeps them so among equal correlations.
            order = np.argsort(-found, axis=1, kind="stable")[:, :partners]
            line = np.repeat(np.arange(len(mine)), order.shape[1])
            order = order.ravel()
            best.append(pd.DataFrame({"series_id": ids[mine[line]], "partner_id": ids[others[order]],
                                      "months": months[line, order].astype("int64"), "correlation": found[line, order]}))
        best = pd.concat(best)
        return best[best["correlation"] > -np.inf]

    pairs = dealt.select("series_id", "months", "ratios", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = pairs.groupBy("low", "high").applyInPandas(compare, FOUND)
    order = Window.partitionBy("series_id").orderBy(F.desc("correlation"), "partner_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners)
            .select("series_id", "rank", "partner_id", "months", "correlation"))
