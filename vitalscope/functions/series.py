"""Per-series statistics as higher-order-function column expressions.

A series is one entity's values of one variable in time order (oldest
first).  ``series_aggregate`` collects it once per group together with the
scalar aggregates the statistics need (count, mean, population std, min,
max), so every later expression reads plain columns.  The statistics are
then pure projections over bounded arrays (a lookback holds at most a few
hundred points), evaluated inside whole-stage code generation; only the two
p-values go through an Arrow UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .pvalues import kendall_p_udf, shapiro_wilk_udf

ENTROPY_M = 2
ENTROPY_R = 0.2
ENTROPY_MIN_POINTS = 10
MIN_POINTS = 3

ALL_STATS = ["skew", "kurt", "rmssd", "mad", "sampen", "normality_p", "trend_tau", "trend_p"]


def series_aggregate(long: DataFrame, group_cols: Sequence[str], order_col: str = "minutes_before_ref",
                     value_col: str = "x") -> DataFrame:
    """One row per series: n, mean, std, min, max, ``xs`` (time order) and ``vs`` (value order)."""
    x = F.col(value_col)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col(order_col)).alias("t"), x.alias("v"))))
    return long.groupBy(*group_cols).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_pop(x).alias("std"),
        F.min(x).alias("mn"), F.max(x).alias("mx"),
        F.transform(ordered, lambda s: s["v"]).alias("xs"),
        F.array_sort(F.collect_list(x)).alias("vs"))


def _at(arr: Column, i: Column) -> Column:
    return F.element_at(arr, i.cast("int"))


def _median_sorted(s: Column, n: Column) -> Column:
    half = (n / 2).cast("int")
    return F.when(n % 2 == 1, _at(s, half + 1)).otherwise((_at(s, half) + _at(s, half + 1)) / 2)


def _central(k: int) -> Column:
    mean = F.col("mean")
    return F.aggregate(F.col("xs"), F.lit(0.0), lambda acc, x: acc + F.pow(x - mean, k)) / F.col("n")


def skew() -> Column:
    return F.when(F.col("mn") != F.col("mx"), _central(3) / F.pow(_central(2), 1.5))


def kurt() -> Column:
    return F.when(F.col("mn") != F.col("mx"), _central(4) / F.pow(_central(2), 2) - 3.0)


def rmssd() -> Column:
    xs, n = F.col("xs"), F.col("n")
    sq = F.aggregate(F.sequence(F.lit(2), F.greatest(n, F.lit(2)).cast("int")), F.lit(0.0),
                     lambda acc, i: acc + F.pow(_at(xs, i) - _at(xs, i - 1), 2))
    return F.when(n >= 2, F.sqrt(sq / (n - 1)))


def mad() -> Column:
    n = F.col("n")
    med = _median_sorted(F.col("vs"), n)
    dev = F.array_sort(F.transform(F.col("vs"), lambda x: F.abs(x - med)))
    return F.when(n >= 1, _median_sorted(dev, n))


def _phi(m: int) -> Column:
    xs, n, mean, std = F.col("xs"), F.col("n").cast("int"), F.col("mean"), F.col("std")
    k_count = n - m + 1
    idx = F.sequence(F.lit(0), F.greatest(k_count - 1, F.lit(0)))
    offs = F.sequence(F.lit(0), F.lit(m - 1))

    def z(a: Column) -> Column:
        return (_at(xs, a + 1) - mean) / std

    matched = F.aggregate(idx, F.lit(0), lambda acc, i: acc + F.when(
        F.forall(idx, lambda j: F.exists(offs, lambda k: F.abs(z(i + k) - z(j + k)) <= F.lit(ENTROPY_R))),
        1).otherwise(0))
    return matched.cast("double") / (k_count * k_count).cast("double")


def sampen() -> Column:
    n = F.col("n")
    a, b = _phi(ENTROPY_M + 1), _phi(ENTROPY_M)
    defined = (n >= ENTROPY_MIN_POINTS) & (F.col("mn") != F.col("mx"))
    val = F.when((a == 0) | (b == 0), F.lit(0.0)).otherwise(-F.log(a / b))
    return F.when(defined, val).otherwise(F.lit(0.0))


def trend_tau() -> Column:
    xs, n = F.col("xs"), F.col("n").cast("int")
    outer = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))

    def pair_sum(f):
        return F.aggregate(outer, F.lit(0).cast("long"), lambda acc, i: acc + F.aggregate(
            F.sequence(i + 1, F.greatest(n, i + 1)), F.lit(0).cast("long"),
            lambda acc2, j: acc2 + f(_at(xs, i), _at(xs, j)).cast("long")))

    s = pair_sum(lambda a, b: F.signum(b - a))
    ties = pair_sum(lambda a, b: F.when(a == b, 1).otherwise(0))
    total = (n * (n - 1) / 2).cast("long")
    den = total.cast("double") * (total - ties).cast("double")
    return F.when((n >= 2) & (total - ties > 0), s.cast("double") / F.sqrt(den)).otherwise(F.lit(0.0))


def normality_p() -> Column:
    return shapiro_wilk_udf(F.col("xs"))


def trend_p() -> Column:
    return kendall_p_udf(F.col("xs"))


STAT_EXPRESSIONS = {
    "skew": skew, "kurt": kurt, "rmssd": rmssd, "mad": mad, "sampen": sampen,
    "normality_p": normality_p, "trend_tau": trend_tau, "trend_p": trend_p,
}


def series_statistics(agg: DataFrame, keep: Sequence[str], stats: Sequence[str] = ALL_STATS,
                      min_points: int = MIN_POINTS) -> DataFrame:
    """Statistics of each aggregated series with at least ``min_points`` values."""
    return agg.filter(F.col("n") >= min_points).select(
        *keep, F.col("n").cast("long").alias("n"), *[STAT_EXPRESSIONS[s]().alias(s) for s in stats])
