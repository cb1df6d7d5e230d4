"""Feature engineering: wide pivot, derived indices and per-series statistics.

Shuffles, in order: (1) the pivot groups the long lookback by
(entity, minute); (2) series are collected per (entity, [window,] variable);
(3) ``entity_features`` pivots the long statistics to one row per entity.
Series are bounded by the lookback, so collecting one into an array never
grows with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import series as S
from ..functions.derived import with_derived
from ..functions.items import DERIVED, SERIES_VARIABLES, VARIABLES
from ..session import run_dir
from ..sources.cohort import cohort_build
from ..sources.sinks import written
from ..sources.tables import KEY, Tables
from .extraction import lookback_measurements

WIDE_KEY = [*KEY, "reference_time", "label", "minutes_before_ref"]

# Cumulative lookback windows: name -> largest minutes_before_ref kept (None = whole lookback).
WINDOWS: dict[str, int | None] = {"all": None, "w30": 30, "w60": 60, "w120": 120}
LOOKBACK_MINUTES = 180
BIN_MINUTES = 30


def pivot_wide(long: DataFrame) -> DataFrame:
    """One row per (entity, anchor, label, minute); each variable = mean of its values there."""
    wide = long.groupBy(*WIDE_KEY).pivot("var_name", VARIABLES).agg(F.avg("valuenum"))
    return wide.select(F.concat_ws("_", F.col("subject_id").cast("string"), F.col("hadm_id").cast("string"))
                       .alias("patient_key"), *WIDE_KEY, *VARIABLES)


def wide_derived(long: DataFrame) -> DataFrame:
    return with_derived(pivot_wide(long)).select("patient_key", *WIDE_KEY, *VARIABLES, *DERIVED)


def series_long(wide: DataFrame, variables: Sequence[str] = SERIES_VARIABLES) -> DataFrame:
    """Non-null (entity, variable, minute, value) points of the wide table."""
    pts = wide.select(*KEY, "minutes_before_ref", *[F.col(v).cast("double") for v in variables]) \
        .unpivot([*KEY, "minutes_before_ref"], list(variables), "var_name", "x")
    return pts.filter(F.col("x").isNotNull())


def series_stats(wide: DataFrame, stats: Sequence[str]) -> DataFrame:
    agg = S.series_aggregate(series_long(wide), [*KEY, "var_name"])
    return S.series_statistics(agg, [*KEY, "var_name"], stats)


def windowed_points(pts: DataFrame) -> DataFrame:
    """Each point once per cumulative window that contains it."""
    m = F.col("minutes_before_ref")
    tags = [F.when(m <= F.lit(lim), F.lit(name)) if lim is not None else F.lit(name)
            for name, lim in WINDOWS.items()]
    return pts.withColumn("window", F.explode(F.filter(F.array(*tags), lambda w: w.isNotNull())))


def ts_windows(wide: DataFrame, stats: Sequence[str] = ("skew", "kurt", "rmssd", "mad")) -> DataFrame:
    agg = S.series_aggregate(windowed_points(series_long(wide)), [*KEY, "window", "var_name"])
    return S.series_statistics(agg, [*KEY, "window", "var_name"], list(stats))


def entity_features(wide: DataFrame, stats: Sequence[str] = S.ALL_STATS) -> DataFrame:
    """One row per entity: label and ``{window}_{variable}_{stat}`` for every series with n >= 3."""
    agg = S.series_aggregate(windowed_points(series_long(wide)), [*KEY, "window", "var_name"])
    long = S.series_statistics(agg, [*KEY, "window", "var_name"], list(stats))
    long = long.withColumn("series", F.concat_ws("_", "window", "var_name"))
    names = [f"{w}_{v}" for w in WINDOWS for v in SERIES_VARIABLES]
    labels = wide.select(*KEY, "label").distinct()
    wide_stats = long.groupBy(*KEY).pivot("series", names).agg(*[F.first(s).alias(s) for s in stats])
    return labels.join(wide_stats, KEY, "left")


def successive_diff(wide: DataFrame) -> DataFrame:
    """Successive differences of each series, oldest first."""
    pts = series_long(wide)
    w = Window.partitionBy(*KEY, "var_name").orderBy(F.desc("minutes_before_ref"))
    return (pts.withColumn("_prev", F.lag("x").over(w))
            .withColumn("i", (F.row_number().over(w) - 1).cast("int"))
            .filter(F.col("_prev").isNotNull())
            .select(*KEY, "var_name", "i", F.col("minutes_before_ref").alias("minutes"),
                    (F.col("x") - F.col("_prev")).alias("diff")))


def binned_stats(long: DataFrame) -> DataFrame:
    """Six equal 30-minute bins of the lookback (0 oldest, 5 at the anchor): mean, min, max."""
    b = F.least(F.floor((F.lit(float(LOOKBACK_MINUTES)) - F.col("minutes_before_ref")) / BIN_MINUTES),
                F.lit(LOOKBACK_MINUTES // BIN_MINUTES - 1)).cast("int")
    return long.groupBy(*KEY, "var_name", b.alias("bin")).agg(
        F.avg("valuenum").alias("mean_value"), F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"))


def feature_matrix(tables: Tables, long: DataFrame | None = None) -> DataFrame:
    """One row per cohort key: label and the mean lookback value of each variable (null if none)."""
    long = lookback_measurements(tables) if long is None else long
    means = long.groupBy(*KEY).pivot("var_name", VARIABLES).agg(F.avg("valuenum"))
    return cohort_build(tables).select(*KEY, "label").join(means, KEY, "left").select(*KEY, "label", *VARIABLES)


def feature_table_profile(matrix: DataFrame, features: Sequence[str] = VARIABLES) -> DataFrame:
    missing = sum((F.col(f).isNull().cast("long") for f in features), F.lit(0).cast("long"))
    return matrix.agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(features)).cast("int").alias("n_features"),
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg"),
        F.count_if(F.col("label") == -1).alias("n_weak"), F.sum(missing).cast("long").alias("missing_cells"))


def row_missing_rate(matrix: DataFrame, features: Sequence[str] = VARIABLES) -> DataFrame:
    missing = sum((F.col(f).isNull().cast("int") for f in features), F.lit(0))
    return matrix.select(*KEY, (missing / F.lit(float(len(features)))).alias("missing_rate"))


# --- (spark, folder) entry points --------------------------------------------
def _wide(spark: SparkSession, root: str) -> DataFrame:
    return wide_derived(lookback_measurements(Tables(spark, root)))


def _stat_query(stat: str):
    def run(spark, root):
        return series_stats(_wide(spark, root), [stat])
    run.__name__ = f"run_ts_{stat}"
    run.__doc__ = f"Per-series {stat} over the lookback, series with at least three values."
    return run


run_ts_skew = _stat_query("skew")
run_ts_kurt = _stat_query("kurt")
run_ts_rmssd = _stat_query("rmssd")
run_ts_mad = _stat_query("mad")
run_ts_sampen = _stat_query("sampen")
run_ts_normality_p = _stat_query("normality_p")
run_ts_trend_tau = _stat_query("trend_tau")
run_ts_trend_p = _stat_query("trend_p")


def run_wide_derived(spark, root):
    """Writes the wide table under a new folder of the shared folder and returns it."""
    return written(_wide(spark, root), run_dir(spark, "wide_derived"))


def run_ts_windows(spark, root):
    return ts_windows(_wide(spark, root))


def run_entity_features(spark, root):
    return entity_features(_wide(spark, root))


def run_successive_diff(spark, root):
    return successive_diff(_wide(spark, root))


def run_binned_stats(spark, root):
    return binned_stats(lookback_measurements(Tables(spark, root)))


def run_feature_table_profile(spark, root):
    return feature_table_profile(feature_matrix(Tables(spark, root)))


def run_row_missing_rate(spark, root):
    return row_missing_rate(feature_matrix(Tables(spark, root)))
