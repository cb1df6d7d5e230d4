"""Error analysis, feature importance and resampling on the feature matrix.

The out-of-fold table joins the bedside score of each labelled admission to
its feature row by key (never by position).  Error groups at a threshold are
compared feature by feature with Welch tests; importances are |t| of the
case/control comparison, averaged over training folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.items import VARIABLES
from ..operators import compare as W
from ..operators.folds import fold_local_standardise, group_kfold
from ..operators.resample import adasyn, smote
from ..sources.tables import KEY, Tables
from .features import feature_matrix
from .scoring import N_FOLDS, scored_set

THRESHOLD = 0.5
MISSING_RATE = "missing_rate"


def oof_join(scored: DataFrame, matrix: DataFrame) -> DataFrame:
    return scored.select(*KEY, "y", "fold", "p").join(matrix.select(*KEY, *VARIABLES), KEY, "inner")


def _with_missing_rate(df: DataFrame, features: Sequence[str] = VARIABLES) -> DataFrame:
    miss = sum((F.col(f).isNull().cast("int") for f in features), F.lit(0))
    return df.withColumn(MISSING_RATE, miss / F.lit(float(len(features))))


def _outcome(t: float) -> F.Column:
    pred = F.col("p") >= F.lit(t)
    pos = F.col("y") == 1
    return (F.when(pred & pos, "TP").when(pred & ~pos, "FP").when(~pred & pos, "FN").otherwise("TN"))


def error_analysis(oof: DataFrame, t: float = THRESHOLD) -> DataFrame:
    rows = _with_missing_rate(oof).withColumn("_o", _outcome(t))
    feats = [*VARIABLES, MISSING_RATE]
    tagged = rows.select(*KEY, *feats, F.explode(F.array(
        F.when(F.col("_o") == "FN", F.struct(F.lit("FN_vs_TP").alias("a"), F.lit(1).alias("g")))
         .when(F.col("_o") == "TP", F.struct(F.lit("FN_vs_TP").alias("a"), F.lit(2).alias("g")))
         .when(F.col("_o") == "FP", F.struct(F.lit("FP_vs_TN").alias("a"), F.lit(1).alias("g")))
         .otherwise(F.struct(F.lit("FP_vs_TN").alias("a"), F.lit(2).alias("g"))))).alias("_s"))
    tagged = tagged.select(F.col("_s.a").alias("analysis"), F.col("_s.g").alias("grp"), *feats)
    return W.welch_from_long(W.to_long(tagged, ["analysis", "grp"], feats), ["analysis"])


def top_error_features(errors: DataFrame, analysis: str = "FN_vs_TP", k: int = 5) -> DataFrame:
    w = Window.orderBy("p_value", "feature")
    sig = errors.filter(F.col("significant") & (F.col("analysis") == analysis))
    return sig.select("feature", "p_value", F.row_number().over(w).cast("int").alias("rank")).filter(
        F.col("rank") <= k)


def melt_box_stats(oof: DataFrame, top: DataFrame, t: float = THRESHOLD) -> DataFrame:
    rows = _with_missing_rate(oof).withColumn("_o", _outcome(t))
    feats = [*VARIABLES, MISSING_RATE]
    kind = F.when(F.col("_o").isin("FN", "FP"), "error").otherwise("correct")
    long = W.to_long(rows.withColumn("kind", kind), [*KEY, "kind"], feats)
    return (long.join(F.broadcast(top.select("feature")), "feature", "inner")
            .filter(F.col("value").isNotNull()).select(*KEY, "feature", "value", "kind"))


def representative_cases(oof: DataFrame, errors: DataFrame, t: float = THRESHOLD, k: int = 5) -> DataFrame:
    feats = [*VARIABLES, MISSING_RATE]
    sig = errors.filter((F.col("analysis") == "FN_vs_TP") & F.col("significant")).select(
        "feature", F.signum("diff").alias("_sign"))
    fn = _with_missing_rate(oof).filter(_outcome(t) == "FN")
    long = W.to_long(fn, KEY, feats).join(F.broadcast(sig), "feature", "inner")
    stats = long.groupBy("feature").agg(F.avg("value").alias("_mu"), F.stddev_pop("value").alias("_sd"))
    part = F.when(F.col("value").isNull() | (F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(0.0)).otherwise(
        F.col("_sign") * (F.col("value") - F.col("_mu")) / F.col("_sd"))
    scores = (long.join(F.broadcast(stats), "feature", "inner").groupBy(*KEY).agg(F.sum(part).alias("score")))
    scores = fn.select(*KEY).join(scores, KEY, "left").select(*KEY, F.coalesce("score", F.lit(0.0)).alias("score"))
    # Distributed top-k (each task keeps k rows); only those k rows are ranked.
    top = scores.orderBy(F.desc("score"), *KEY).limit(k)
    w = Window.orderBy(F.desc("score"), *KEY)
    return top.select(*KEY, "score", F.row_number().over(w).cast("int").alias("rank"))


def fold_importance(matrix: DataFrame, features: Sequence[str] = VARIABLES, k: int = N_FOLDS) -> DataFrame:
    """|Welch t| of cases vs controls on the training rows of each fold f (rows not in f)."""
    rows = matrix.filter(F.col("label").isin(0, 1)).withColumn("grp", F.when(F.col("label") == 1, 1).otherwise(2))
    rows = rows.withColumn("_fold", F.pmod(F.col("subject_id"), F.lit(k)))
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("_fold"))
    train = rows.withColumn("fold", F.explode(others))
    tests = W.welch_from_long(W.to_long(train, ["fold", "grp"], features), ["fold"])
    return tests.select("fold", "feature", F.abs("t").alias("importance")).filter(F.col("importance").isNotNull())


def avg_importance(per_fold: DataFrame) -> DataFrame:
    agg = per_fold.groupBy("feature").agg(F.avg("importance").alias("mean_importance"),
                                          F.count("importance").alias("n_folds"))
    w = Window.orderBy(F.desc("mean_importance"), "feature")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def normalised_importance(tests: DataFrame) -> DataFrame:
    imp = tests.select("feature", F.abs("t").alias("importance"))
    mx = imp.agg(F.max("importance").alias("_mx"))
    pct = F.when(F.col("_mx") != 0, 100.0 * F.col("importance") / F.col("_mx"))
    w = Window.orderBy(F.desc_nulls_last("pct"), "feature")
    return (imp.crossJoin(F.broadcast(mx)).select("feature", "importance", pct.alias("pct"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def select_by_importance(avg: DataFrame, threshold: float = 0.0, min_features: int = 5) -> DataFrame:
    """Drop features with mean importance <= threshold, weakest first, keeping ``min_features``."""
    w = Window.orderBy("mean_importance", "feature")
    n = avg.count()
    ranked = avg.withColumn("_r", F.row_number().over(w))
    dropped = (F.col("mean_importance") <= F.lit(threshold)) & (F.col("_r") <= F.lit(max(n - min_features, 0)))
    return ranked.select("feature", "mean_importance", (~dropped).alias("kept"))


def labelled_matrix(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("label") != -1)


def simple_impute_scale(matrix: DataFrame, k: int = N_FOLDS) -> DataFrame:
    rows = labelled_matrix(matrix).withColumn("fold", F.pmod(F.col("subject_id"), F.lit(k)))
    long = W.to_long(rows, [*KEY, "fold"], VARIABLES)
    return fold_local_standardise(long, KEY, "fold", k)


def mean_filled(matrix: DataFrame, features: Sequence[str] = VARIABLES) -> DataFrame:
    """Nulls replaced by the column mean of the non-null values (one aggregate row, broadcast)."""
    means = matrix.agg(*[F.avg(f).alias(f"_m_{f}") for f in features])
    return matrix.crossJoin(F.broadcast(means)).select(
        *[c for c in matrix.columns if c not in features],
        *[F.coalesce(F.col(f), F.col(f"_m_{f}")).alias(f) for f in features])


# --- (spark, folder) entry points --------------------------------------------
def _t(spark, root) -> Tables:
    return Tables(spark, root)


def _oof(spark, root) -> DataFrame:
    t = _t(spark, root)
    return oof_join(scored_set(t), feature_matrix(t))


def run_oof_join(spark, root):
    return _oof(spark, root)


def run_welch_compare(spark, root):
    return W.welch_compare(feature_matrix(_t(spark, root)), VARIABLES)


def run_error_analysis(spark, root):
    return error_analysis(_oof(spark, root))


def run_top_error_features(spark, root):
    return top_error_features(error_analysis(_oof(spark, root)))


def run_melt_box_stats(spark, root):
    oof = _oof(spark, root).cache()
    return melt_box_stats(oof, top_error_features(error_analysis(oof)))


def run_representative_cases(spark, root):
    oof = _oof(spark, root).cache()
    return representative_cases(oof, error_analysis(oof))


def run_avg_importance(spark, root):
    return avg_importance(fold_importance(feature_matrix(_t(spark, root))))


def run_normalised_importance(spark, root):
    return normalised_importance(W.welch_compare(feature_matrix(_t(spark, root)), VARIABLES))


def run_select_by_importance(spark, root):
    return select_by_importance(avg_importance(fold_importance(feature_matrix(_t(spark, root)))))


def run_simple_impute_scale(spark, root):
    return simple_impute_scale(feature_matrix(_t(spark, root)))


def run_group_kfold(spark, root):
    rows = labelled_matrix(feature_matrix(_t(spark, root))).select(*KEY)
    return group_kfold(rows, "subject_id").select(*KEY, "fold")


def run_smote(spark, root):
    m = mean_filled(labelled_matrix(feature_matrix(_t(spark, root)))).cache()
    return smote(m, "hadm_id", VARIABLES)


def run_adasyn(spark, root):
    m = mean_filled(labelled_matrix(feature_matrix(_t(spark, root)))).cache()
    return adasyn(m, "hadm_id", VARIABLES)
