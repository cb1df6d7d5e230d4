"""Who is in the study: admissions left after each step, the baseline table, and drift of the measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.items import DERIVED, LAB_ITEMS, VARIABLES, VITAL_ITEMS, variable_of
from ..operators.joins import hours_between
from ..operators.missing import greedy_removal
from ..operators.rankstats import cumulative_counts
from ..session import run_dir
from ..sources.cohort import COHORT_LISTS, build_cohort
from ..sources.sinks import write_table
from ..sources.tables import KEY, Tables
from .extraction import lookback_join, measurement_rows, reference_times
from .features import entity_features, wide_derived

#: Label of each cohort list.
LABELS = {name: label for name, label, _ in COHORT_LISTS}


def _named(rows: DataFrame) -> DataFrame:
    """Keys with the name of their list."""
    name = F.coalesce(*(F.when(F.col("label") == label, name) for name, label in LABELS.items()))
    return rows.select(*KEY, name.alias("cohort"))


def _lookback(tables: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Anchored admissions and their measurements; written, since several results read them."""
    spark = tables.spark
    anchors = spark.read.parquet(write_table(reference_times(tables), f"{out_dir}/anchors"))
    return anchors, spark.read.parquet(write_table(lookback_join(measurement_rows(tables), anchors), f"{out_dir}/measurements"))


def cohort_flow(tables: Tables, out_dir: str) -> DataFrame:
    """Admissions and patients of each cohort after every step, from the lists to the model table."""
    built = build_cohort(tables)
    anchors, long = _lookback(tables, out_dir)
    features = entity_features(wide_derived(long))
    features = tables.spark.read.parquet(write_table(features.where("label != -1"), f"{out_dir}/features"))
    kept = greedy_removal(features, [c for c in features.columns if c not in (*KEY, "label")])
    steps = {"listed": built.cohort.unionByName(built.quarantine), "known": built.cohort, "anchored": anchors,
             "extracted": long.select(*KEY, "label").distinct(), "kept": kept}
    rows = None
    for step, table in steps.items():
        own = _named(table).withColumn("step", F.lit(step))
        rows = own if rows is None else rows.unionByName(own)
    every = tables.spark.createDataFrame([(step, cohort) for step in steps for cohort in LABELS], "step string, cohort string")
    counts = rows.groupBy("step", "cohort").agg(F.count_distinct(*KEY).alias("admissions"), F.count_distinct("subject_id").alias("patients"))
    return every.join(counts, ["step", "cohort"], "left").fillna(0)


def cohort_characteristics(tables: Tables, out_dir: str) -> DataFrame:
    """The baseline table: how each cohort's admissions are distributed, and how far from the controls."""
    anchors, long = _lookback(tables, out_dir)
    stay = F.when(F.col("dischtime") >= F.col("admittime"), hours_between("admittime", "dischtime"))
    admissions = tables.admissions.groupBy(*KEY).agg(F.min("admittime").alias("admittime"), F.min("dischtime").alias("dischtime"),
                                                     F.max("hospital_expire_flag").cast("double").alias("died")).select(*KEY, stay.alias("los_hours"), "died")
    variables = [*VARIABLES, *DERIVED]
    means = wide_derived(long).groupBy(*KEY).agg(*(F.avg(v).alias(v) for v in variables))
    names = ["los_hours", "died", "n_measurements", *variables]
    values = (anchors.join(admissions, KEY, "left").join(long.groupBy(*KEY).agg(F.count("*").alias("n_measurements")), KEY, "left").join(means, KEY, "left")
              .withColumn("n_measurements", F.coalesce("n_measurements", F.lit(0))))
    cells = (values.join(_named(anchors), KEY).select("cohort", *(F.col(n).cast("double") for n in names)).unpivot(["cohort"], names, "characteristic", "value"))
    quartile = lambda q: F.percentile("value", q)
    stats = cells.groupBy("characteristic", "cohort").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"))
    every = tables.spark.createDataFrame([(n, cohort) for n in names for cohort in LABELS], "characteristic string, cohort string")
    stats = every.join(stats, ["characteristic", "cohort"], "left").fillna(0, ["n", "missing"])
    stats = tables.spark.read.parquet(write_table(stats, f"{out_dir}/characteristics"))
    controls = stats.where("cohort = 'clean'").select("characteristic", F.col("mean").alias("control_mean"), F.col("std").alias("control_std"))
    pooled = F.sqrt((F.pow("std", 2) + F.pow("control_std", 2)) / 2)
    return stats.join(F.broadcast(controls), "characteristic").select(
        *stats.columns, F.when(pooled != 0, (F.col("mean") - F.col("control_mean")) / pooled).alias("smd"))


def _model_values(rows: DataFrame, items: list[int]) -> DataFrame:
    """Usable values of the items, by variable; shares written as percentages become shares."""
    value = F.col("valuenum")
    known = rows.where(F.col("itemid").isin(items) & value.isNotNull() & ~F.isnan(value)).withColumn("variable", variable_of("itemid"))
    share = F.col("variable").isin("FiO2", "SpO2") & (value > 1)
    return known.select("subject_id", "charttime", "variable", F.when(share, value / 100).otherwise(value).alias("value"))


def input_drift(tables: Tables) -> DataFrame:
    """How far each month's values of every model variable have moved from those the model was trained on.

    ``ks`` is the largest distance between the two distribution functions.  It is reached at a value
    of the month or right before one, so both functions are only compared there.
    """
    vital, lab = list(VITAL_ITEMS), list(LAB_ITEMS)
    now = (_model_values(tables.chartevents, vital).unionByName(_model_values(tables.labevents, lab))
           .withColumn("month", F.trunc(F.col("charttime").cast("date"), "month")))
    trained = _model_values(tables.read("study_measurements"), [*vital, *lab])
    by = ["month", "variable"]
    summary = now.groupBy(*by).agg(F.count("*").alias("n"), F.count_distinct("subject_id").alias("n_patients"), F.percentile("value", 0.5).alias("median"))
    medians = trained.groupBy("variable").agg(F.percentile("value", 0.5).alias("training_median"))

    # Values are counted once each; ``pos`` counts training values and is 0 for values of the months only.
    months = now.groupBy(*by, "value").agg(F.count("*").alias("pos")).withColumn("neg", F.lit(0).cast("long"))
    known = (trained.select("variable", "value", F.lit(1).alias("one")).unionByName(months.select("variable", "value", F.lit(0).alias("one")))
             .groupBy("variable", "value").agg(F.sum("one").alias("pos")).withColumn("neg", F.lit(0).cast("long")))
    total, at, above = F.col("total_pos"), F.col("pos"), F.col("cum_pos")
    upto, below = F.try_divide(total - above + at, total), F.try_divide(total - above, total)
    reference = cumulative_counts(known, "value", ["variable"]).select("variable", "value", upto.alias("t_upto"), below.alias("t_below"))
    own = cumulative_counts(months, "value", by).select(*by, "value", upto.alias("upto"), below.alias("below"))
    distance = own.join(reference, ["variable", "value"]).groupBy(*by).agg(
        F.max(F.greatest(F.abs(F.col("upto") - F.col("t_upto")), F.abs(F.col("below") - F.col("t_below")))).alias("ks"))
    return summary.join(F.broadcast(medians), "variable", "left").join(distance, by).select(*by, "n", "n_patients", "median", "training_median", "ks")


def run_cohort_flow(spark: SparkSession, root: str) -> DataFrame:
    return cohort_flow(Tables(spark, root), run_dir(spark, "cohort_flow"))


def run_cohort_characteristics(spark: SparkSession, root: str) -> DataFrame:
    return cohort_characteristics(Tables(spark, root), run_dir(spark, "cohort_characteristics"))


def run_input_drift(spark: SparkSession, root: str) -> DataFrame:
    return input_drift(Tables(spark, root))
