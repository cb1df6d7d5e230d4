"""Risk models on the labelled cohort: preprocessing, fits, search, selection and evaluation.

Rows are the cohort's cases and controls with their engineered lookback features; folds
keep the admissions of one patient together.  Fits are those of ``learning``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.items import VARIABLES
from ..operators import boosting as B
from ..operators import missing as M
from ..operators.blocks import LargeTable, SmallTable, each
from ..operators.compare import to_long
from ..operators.impute import mice
from ..operators.oversample import add_cases
from ..operators.search import TRIALS, settings
from ..session import run_dir
from ..sources.cohort import cohort_build
from ..sources.sinks import write_table
from ..sources.tables import KEY, Tables
from . import selection
from .extraction import lookback_measurements
from .features import binned_stats, entity_features, wide_derived
from .learning import MODELS, best_trials, explained, feature_names, fit_all, labelled, logistic_weights, out_of_fold, save, scored, search, stacking_weights, trial_table
from .scoring import blend_weight_search, cv_detail_long, cv_summary


def fitted_scores(rows: DataFrame, models: dict[str, B.Settings]) -> DataFrame:
    """Every row scored by models fitted on all rows."""
    return scored(rows, {None: fit_all(rows, models)}, feature_names(rows), [*KEY, "y"])


def fit_boosted_b(rows: DataFrame, trials: int = TRIALS) -> DataFrame:
    """The leaf-wise model with the parameters of its best trial."""
    values, _ = best_trials(search(rows, ["boosted_b"], trials))["boosted_b"]
    return fitted_scores(rows, {"boosted_b": settings(B.MODEL_B, values)})


def fit_stacker(oof: DataFrame, names: Sequence[str] = tuple(MODELS)) -> DataFrame:
    """Constant and weights of the logistic model on the out-of-fold scores."""
    table, = each(oof.select(*KEY, "y", "fold", *names), names, lambda t, _: _stacked(t, names), [None])
    return oof.sparkSession.createDataFrame(list(zip(["(intercept)", *names], table)), "score string, weight double")


def _stacked(table: SmallTable | LargeTable, names: Sequence[str]) -> list[float]:
    rows = table.rows(lambda fold: fold >= 0)
    rows.apply(lambda b: b.update({n: b["x"][:, i] for i, n in enumerate(names)}))
    return stacking_weights(rows, names).tolist()


def param_search(rows: DataFrame, trials: int = TRIALS) -> DataFrame:
    """Every trial of both models, a row per parameter; ``best`` marks each model's best trial."""
    table = trial_table(rows.sparkSession, search(rows, trials=trials))
    place = F.dense_rank().over(Window.partitionBy("model").orderBy(F.desc("cv_score"), "trial"))
    return table.withColumn("best", place == 1)


def local_attribution(rows: DataFrame) -> DataFrame:
    """Exact Shapley values of every row and kept feature for the depth-wise model."""
    return explained(rows, fit_all(rows, {"boosted_a": B.MODEL_A}), feature_names(rows)).drop("model")


def attribution_ranking(attr: DataFrame) -> DataFrame:
    agg = attr.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    w = Window.orderBy(F.desc("mean_abs_contribution"), "feature")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def binned_matrix(tables: Tables) -> tuple[DataFrame, list[str]]:
    """One row per cohort key: mean/min/max of each variable in each 30-minute bin."""
    b = binned_stats(lookback_measurements(tables)).withColumn(
        "cell", F.concat_ws("_t", "var_name", F.col("bin").cast("string")))
    cells = [f"{v}_t{i}" for v in VARIABLES for i in range(6)]
    wide = b.groupBy(*KEY).pivot("cell", cells).agg(F.first("mean_value").alias("mean"),
                                                    F.first("min_value").alias("min"),
                                                    F.first("max_value").alias("max"))
    names = [f"{c}_{s}" for c in cells for s in ("mean", "min", "max")]
    return cohort_build(tables).select(*KEY, "label").join(wide, KEY, "left"), names


def fit_baseline_lr(tables: Tables) -> DataFrame:
    """Fill with medians, standardise, oversample cases and fit a logistic regression; return its coefficients."""
    matrix, names = binned_matrix(tables)
    rows = labelled(matrix)
    medians = {r["feature"]: r["m"] for r in to_long(rows, [], names).groupBy("feature").agg(F.median("value").alias("m")).collect()}
    fill = np.array([medians[n] if medians[n] is not None else 0.0 for n in names])

    def fit(table: SmallTable | LargeTable, _: None) -> list[float]:
        part = table.rows(lambda fold: fold >= 0)
        part.apply(lambda b: b.update(z=np.where(np.isnan(b["x"]), fill, b["x"])))
        n, total = part.total(lambda b: np.stack([np.full(len(names), len(b["z"])), b["z"].sum(0)]))
        spread = np.sqrt(part.total(lambda b: ((b["z"] - total / n)**2).sum(0)) / n)
        part.apply(lambda b: b.update(z=(b["z"] - total / n) / np.where(spread > 0, spread, 1.0)))
        part.apply(lambda b: add_cases(b, np.ones(len(b["y"]), bool)))
        return logistic_weights(part, lambda b: b["z"]).tolist()

    intercept, *weights = each(rows, names, fit, [None])[0]
    return rows.sparkSession.createDataFrame([*zip(names, weights), ("(intercept)", intercept)], "feature string, coefficient double")


def engineered_features(tables: Tables) -> tuple[DataFrame, list[str]]:
    """The per-entity engineered feature table and its feature columns."""
    ef = entity_features(wide_derived(lookback_measurements(tables)))
    return ef, [c for c in ef.columns if c not in (*KEY, "label")]


def missing_treated(matrix: DataFrame, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Drop weak labels, greedily remove controls, keep features within both missing-rate limits."""
    # The removal reads its input twice (ranks, then the kept rows): hold it until the kept rows are cached.
    labelled = matrix.filter(F.col("label") != -1).cache()
    after = M.greedy_removal(labelled, features).cache()
    usable = [r["feature"] for r in M.usable_features(after, features).filter("usable").collect()]
    labelled.unpersist()
    return after.select(*KEY, "label", *usable), usable


def preprocess_features(matrix: DataFrame, features: Sequence[str], n_imputations: int = 5) -> DataFrame:
    """Greedy control removal, asymmetric missing-rate filter and chained-equation imputation."""
    treated, usable = missing_treated(matrix, features)
    return mice(treated, KEY, usable, n_imputations=n_imputations, floor=0.0)


def mice_impute(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Five chained-equation runs over the usable features, averaged, imputed values floored at zero."""
    return preprocess_features(matrix, features, n_imputations=5)


def final_impute(treated: DataFrame, selected: Sequence[str]) -> DataFrame:
    """Deterministic iterative imputer fitted on the labelled training matrix, selected features only."""
    rows = treated.filter(F.col("label").isin(0, 1)).select(*KEY, "label", *selected)
    return mice(rows, KEY, list(selected), n_imputations=1, floor=None, noise=False)


def train_evaluate(rows: DataFrame, out_dir: str, trials: int = TRIALS) -> DataFrame:
    """Select features, tune both models, score every row out of fold, blend and evaluate per fold; writes each result."""
    spark = rows.sparkSession
    chosen = spark.read.parquet(write_table(selection.select_cv(rows), f"{out_dir}/selected_features"))
    kept = [r["feature"] for r in chosen.filter("kept").collect()]
    rows = rows.select(*KEY, "y", "fold", *kept)
    found = search(rows, trials=trials)
    write_table(trial_table(spark, found), f"{out_dir}/search_trials")
    tuned = {name: settings(MODELS[name], values) for name, (values, _) in best_trials(found).items()}
    save(spark, fit_all(rows, tuned), f"{out_dir}/models")
    oof, _ = out_of_fold(rows, models=tuned)
    weights = spark.read.parquet(write_table(blend_weight_search(oof, *tuned), f"{out_dir}/blend_weights"))
    best = weights.filter("best").first()
    w = float(best["w"]) if best else 0.5
    a, b = (F.col(name) for name in tuned)
    oof = spark.read.parquet(write_table(oof.withColumn("blend", w * a + (1 - w) * b), f"{out_dir}/oof_scores"))
    detail = spark.read.parquet(write_table(cv_detail_long(oof, [*tuned, "soft_vote", "stacking", "blend"]), f"{out_dir}/cv_detail"))
    return spark.read.parquet(write_table(cv_summary(detail), f"{out_dir}/cv_summary"))


# --- (spark, folder) entry points --------------------------------------------
def _rows(spark: SparkSession, root: str) -> DataFrame:
    """The cohort's cases and controls with engineered features and folds."""
    return labelled(engineered_features(Tables(spark, root))[0])


def run_fit_boosted_a(spark, root):
    return fitted_scores(_rows(spark, root), {"boosted_a": B.MODEL_A})


def run_fit_boosted_b(spark, root):
    return fit_boosted_b(_rows(spark, root))


def run_oof_predict(spark, root):
    return out_of_fold(_rows(spark, root))[0]


def run_fit_stacker(spark, root):
    return fit_stacker(out_of_fold(_rows(spark, root))[0])


def run_gain_importance(spark, root):
    return selection.gain_importance(_rows(spark, root))


def run_perm_importance(spark, root):
    return selection.permutation_importance(_rows(spark, root)).drop("fold")


def run_select_cv(spark, root):
    return selection.select_cv(_rows(spark, root))


def run_select_rfe(spark, root):
    return selection.select_rfe(_rows(spark, root))


def run_null_stats(spark, root):
    return selection.null_stats(selection.null_importances(_rows(spark, root)))


def run_importance_join(spark, root):
    rows = _rows(spark, root)
    return selection.importance_join(selection.gain_importance(rows), selection.null_stats(selection.null_importances(rows)))


def run_select_null_importance(spark, root):
    return selection.select_null_importance(_rows(spark, root))


def run_param_search(spark, root):
    return param_search(_rows(spark, root))


def run_local_attribution(spark, root):
    return local_attribution(_rows(spark, root))


def run_attribution_ranking(spark, root):
    return attribution_ranking(local_attribution(_rows(spark, root)))


def run_fit_baseline_lr(spark, root):
    return fit_baseline_lr(Tables(spark, root))


def run_mice_impute(spark, root):
    return mice_impute(*engineered_features(Tables(spark, root)))


def run_final_impute(spark, root):
    matrix, names = engineered_features(Tables(spark, root))
    kept = {r["feature"] for r in selection.select_cv(labelled(matrix)).filter("kept").collect()}
    treated, usable = missing_treated(matrix, names)
    return final_impute(treated, [f for f in usable if f in kept])


def run_preprocess_features(spark, root):
    return preprocess_features(*engineered_features(Tables(spark, root)))


def run_train_evaluate(spark, root):
    return train_evaluate(_rows(spark, root), run_dir(spark, "train_evaluate"))
