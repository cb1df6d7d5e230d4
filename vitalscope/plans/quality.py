"""Cohort preparation and missing-data handling of the feature table.

The feature matrix is one row per cohort admission with the mean lookback
value of each of the ten variables.  Missing-data steps: profile missing
rates per group, greedily drop controls that carry the most excess
missingness, keep features within asymmetric limits (control 50 %, case
85 %), then impute.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.items import VARIABLES
from ..operators import missing as M
from ..operators.sampling import exact_sample, sample_rows
from ..session import run_dir
from ..sources.cohort import cohort_build, cohort_overlap_audit, write_cohort, write_cohort_lists
from ..sources.tables import KEY, Tables
from .features import feature_matrix

CONTROL_RATIO = 0.05
CONTROLS_PER_CASE = 10
SEED = 42


def group_name(cohort: DataFrame) -> DataFrame:
    return cohort.select(*KEY, "label", M.group_of().alias("group"))


def drop_weak_label(cohort: DataFrame) -> DataFrame:
    return cohort.filter(F.col("label") != -1)


def class_balance(cohort: DataFrame) -> DataFrame:
    c = drop_weak_label(cohort).agg(F.count_if(F.col("label") == 1).alias("n_pos"),
                                    F.count_if(F.col("label") == 0).alias("n_neg"))
    return c.withColumn("pos_weight", F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1)).cast("double"))


def downsample_controls(cohort: DataFrame, ratio: float = CONTROL_RATIO, seed: int = SEED) -> DataFrame:
    """All cases and weak labels plus exactly n controls, n = min(N, max(floor(ratio*N), 10*cases))."""
    counts = cohort.agg(F.count_if(F.col("label") == 0).alias("N"), F.count_if(F.col("label") == 1).alias("c")).first()
    n_controls, n_cases = int(counts["N"]), int(counts["c"])
    n = min(n_controls, max(math.floor(ratio * n_controls), CONTROLS_PER_CASE * n_cases))
    controls = exact_sample(cohort.filter(F.col("label") == 0).select(*KEY, "label"), n, seed, KEY)
    return cohort.filter(F.col("label") != 0).select(*KEY, "label").unionByName(controls)


# --- (spark, folder) entry points --------------------------------------------
def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _matrix(spark, root) -> DataFrame:
    return feature_matrix(_tables(spark, root))


def run_cohort_build(spark, root):
    return write_cohort(_tables(spark, root), run_dir(spark, "cohort_build"))


def run_cohort_overlap_audit(spark, root):
    return cohort_overlap_audit(_tables(spark, root))


def run_cohort_definition(spark, root):
    return write_cohort_lists(_tables(spark, root), run_dir(spark, "cohort_definition"))


def run_group_name(spark, root):
    return group_name(cohort_build(_tables(spark, root)))


def run_drop_weak_label(spark, root):
    return drop_weak_label(cohort_build(_tables(spark, root)))


def run_class_balance(spark, root):
    return class_balance(cohort_build(_tables(spark, root)))


def run_downsample_controls(spark, root):
    return downsample_controls(cohort_build(_tables(spark, root)))


def run_sample_rows(spark, root):
    return sample_rows(_tables(spark, root).chartevents)


def run_missing_summary(spark, root):
    return M.missing_summary(_matrix(spark, root), VARIABLES)


def run_missing_summary_overall(spark, root):
    return M.missing_summary_overall(M.missing_summary(_matrix(spark, root), VARIABLES))


def run_topk_missing(spark, root):
    return M.topk_missing(M.missing_summary(_matrix(spark, root), VARIABLES))


def run_missing_exceeding(spark, root):
    return M.missing_exceeding(_matrix(spark, root), VARIABLES)


def run_removal_priority(spark, root):
    return M.removal_priority(_matrix(spark, root), VARIABLES)


def run_greedy_removal(spark, root):
    return M.greedy_removal(_matrix(spark, root), VARIABLES)


def run_usable_features(spark, root):
    return M.usable_features(M.greedy_removal(_matrix(spark, root), VARIABLES), VARIABLES)


def run_preprocess_report(spark, root):
    before = _matrix(spark, root).cache()
    after = M.greedy_removal(before, VARIABLES)
    return M.preprocess_report(before, after, M.usable_features(after, VARIABLES), VARIABLES)
