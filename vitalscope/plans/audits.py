"""Operational audits of the raw charting and label tables.

Each audit is one or two aggregations; hot admissions or stays are split by
day before any per-stay ordering so that a single long stay never lands in
one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.items import HEART_RATE_ITEM, VITAL_ITEMS
from ..operators.joins import hours_between
from ..session import run_dir
from ..sources import clinical as C
from ..sources.tables import Tables, is_finite

GAP_HOURS = 4.0
LATE_HOURS = 1
FINDINGS = ["pneumothorax", "pleural_effusion", "lung_opacity", "support_devices", "no_finding"]


def charting_gaps(chart: DataFrame, itemid: int = HEART_RATE_ITEM, gap_hours: float = GAP_HOURS) -> DataFrame:
    """Gaps longer than ``gap_hours`` between consecutive distinct chart times of one item per stay.

    Times are first split by (stay, day): gaps inside a day come from a window
    over that day, gaps across days from the small per-day min/max table.
    """
    times = (chart.filter((F.col("itemid") == itemid) & F.col("stay_id").isNotNull())
             .select("stay_id", "charttime").distinct()
             .withColumn("day", F.to_date("charttime")))
    in_day = Window.partitionBy("stay_id", "day").orderBy("charttime")
    inner = (times.withColumn("gap_start", F.lag("charttime").over(in_day))
             .select("stay_id", "gap_start", F.col("charttime").alias("gap_end"))
             .filter(F.col("gap_start").isNotNull()))
    days = times.groupBy("stay_id", "day").agg(F.min("charttime").alias("first"), F.max("charttime").alias("last"))
    across_w = Window.partitionBy("stay_id").orderBy("day")
    across = (days.withColumn("gap_start", F.lag("last").over(across_w))
              .select("stay_id", "gap_start", F.col("first").alias("gap_end"))
              .filter(F.col("gap_start").isNotNull()))
    gaps = inner.unionByName(across).withColumn("gap_hours", hours_between("gap_start", "gap_end"))
    return gaps.filter(F.col("gap_hours") > gap_hours)


def charting_volume(chart: DataFrame) -> DataFrame:
    total = chart.agg(F.count(F.lit(1)).alias("_all"))
    per = (chart.filter(F.col("hadm_id").isNotNull()).groupBy("hadm_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("itemid").alias("items")))
    return per.crossJoin(F.broadcast(total)).select("hadm_id", "rows", "items",
                                                    (F.col("rows") / F.col("_all")).alias("share"))


def late_arrival_report(chart: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    delay = hours_between("charttime", "storetime")
    late = F.col("storetime") > F.col("charttime") + F.expr(f"INTERVAL {late_hours} HOURS")
    return chart.groupBy(F.to_date("charttime").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"),
        F.count_if(F.col("storetime").isNull()).alias("no_store"), F.max(delay).alias("max_delay_hours"))


def cxr_labeler_agreement(labels: DataFrame) -> DataFrame:
    rows = labels.distinct()
    che = F.col("labeler") == "CheXpert"
    neg = F.col("labeler") == "NegBio"
    per_study = rows.groupBy("study_id").agg(
        F.count_if(che).alias("_nc"), F.count_if(neg).alias("_nn"),
        *[F.max(F.when(che, F.col(f))).alias(f"c_{f}") for f in FINDINGS],
        *[F.max(F.when(neg, F.col(f))).alias(f"n_{f}") for f in FINDINGS])
    paired = per_study.filter((F.col("_nc") == 1) & (F.col("_nn") == 1))
    stacked = paired.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("finding"), F.col(f"c_{f}").alias("a"), F.col(f"n_{f}").alias("b"))
        for f in FINDINGS])).alias("s")).select("s.*")
    return stacked.groupBy("finding").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(F.col("a").eqNullSafe(F.col("b"))).alias("agree"),
        F.count_if((F.col("a") == 1.0) & (F.col("b") == 1.0)).alias("both_positive"))


def patients_per_day_approx(chart: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct patients per chart day by HyperLogLog++ (relative error well under 2 %)."""
    return chart.groupBy(F.to_date("charttime").alias("day")).agg(
        F.approx_count_distinct("subject_id", rsd).alias("patients"), F.count(F.lit(1)).alias("rows"))


def vital_quantiles_approx(chart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th/50th/95th percentiles per vital item (rank error at most n/accuracy)."""
    rows = chart.filter(F.col("itemid").isin(list(VITAL_ITEMS)) & is_finite("valuenum"))
    q = F.percentile_approx("valuenum", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "itemid", "n", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95"))


# --- (spark, folder) entry points --------------------------------------------
def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def run_charting_gaps(spark, root):
    return charting_gaps(_t(spark, root).chartevents)


def run_charting_volume(spark, root):
    return charting_volume(_t(spark, root).chartevents)


def run_late_arrival_report(spark, root):
    return late_arrival_report(_t(spark, root).chartevents)


def run_cxr_labeler_agreement(spark, root):
    return cxr_labeler_agreement(_t(spark, root).cxr_labels)


def run_patients_per_day_approx(spark, root):
    return patients_per_day_approx(_t(spark, root).chartevents)


def run_vital_quantiles_approx(spark, root):
    return vital_quantiles_approx(_t(spark, root).chartevents)


def run_admissions_validate(spark, root):
    return C.write_admissions(_t(spark, root), run_dir(spark, "admissions_validate"))


def run_lab_result_dedup(spark, root):
    return C.lab_result_dedup(_t(spark, root).labevents)


def run_lab_abnormal_rate(spark, root):
    return C.lab_abnormal_rate(C.lab_result_dedup(_t(spark, root).labevents))


def run_procedure_order_upsert(spark, root):
    return C.upsert_orders(spark, _t(spark, root).procedureevents, run_dir(spark, "procedure_orders"))
