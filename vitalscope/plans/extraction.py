"""Extraction: cohort → anchors → three-hour lookback of vitals and blood gases.

The whole stage is one lazy plan::

    cohort ⟕ admissions ⟕ chest-tube placement → anchor time
    (chart vitals ∪ lab blood gases) ⋈[key, anchor-3h ≤ t ≤ anchor] anchors

Item and value filters are written before any join so they reach the parquet
scans; the cohort restriction is a semi-join (broadcast when the cohort is
small enough, checked), and the lookback is an equi-key join with the time band
as residual predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.items import CHEST_TUBE_ICD9, CHEST_TUBE_ITEM, LAB_ITEMS, VITAL_ITEMS, variable_of
from ..operators.joins import bounded_broadcast, minutes_between, hours_between, semi_join
from ..session import run_dir
from ..sources.cohort import cohort_build
from ..sources.sinks import write_table, written
from ..sources.tables import KEY, Tables

LOOKBACK_HOURS = 3
CONTROL_ANCHOR_HOURS = 24

MEASUREMENT_COLUMNS = ["subject_id", "hadm_id", "charttime", "itemid", "valuenum"]


def scan_vitals(tables: Tables, cohort: DataFrame | None = None) -> DataFrame:
    """Cohort chart rows of the vital-sign items with a numeric value (NaN kept)."""
    cohort = cohort_build(tables) if cohort is None else cohort
    rows = (tables.chartevents.select(*MEASUREMENT_COLUMNS)
            .filter(F.col("itemid").isin(list(VITAL_ITEMS)) & F.col("valuenum").isNotNull()
                    & F.col("hadm_id").isNotNull()))
    return semi_join(rows, cohort, KEY)


def scan_labs(tables: Tables, cohort: DataFrame | None = None) -> DataFrame:
    """Cohort lab rows of the blood-gas items with a numeric value."""
    cohort = cohort_build(tables) if cohort is None else cohort
    rows = (tables.labevents.select(*MEASUREMENT_COLUMNS)
            .filter(F.col("itemid").isin(list(LAB_ITEMS)) & F.col("valuenum").isNotNull()
                    & F.col("hadm_id").isNotNull()))
    return semi_join(rows, cohort, KEY)


def scan_admissions(tables: Tables, cohort: DataFrame | None = None) -> DataFrame:
    """Distinct admission/discharge times of cohort admissions."""
    cohort = cohort_build(tables) if cohort is None else cohort
    adm = tables.admissions.select(*KEY, "admittime", "dischtime")
    return semi_join(adm, cohort, KEY).distinct()


def cohort_semijoin(tables: Tables) -> DataFrame:
    """All chart rows of cohort admissions (repeats kept, null admissions dropped)."""
    rows = tables.chartevents.filter(F.col("hadm_id").isNotNull())
    return semi_join(rows, cohort_build(tables), KEY)


def label_match_items(tables: Tables) -> DataFrame:
    """Dictionary items whose label names a placed chest tube."""
    lab = F.lower(F.col("label"))
    return tables.d_items.filter(lab.contains("chest tube") & lab.contains("placed")).select("itemid", "label")


def chest_tube_admissions(tables: Tables) -> DataFrame:
    """Distinct admission keys with an ICD-9 chest-tube procedure code, with the code count."""
    return (tables.procedures_icd
            .filter((F.col("icd_version") == 9) & F.col("icd_code").isin(CHEST_TUBE_ICD9))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_codes")))


def procedure_time(tables: Tables) -> DataFrame:
    """Earliest chest-tube placement per admission that carries a chest-tube code.

    The item dictionary is a fixed, small table, so the matched item list is
    broadcast (size checked); placement events are pre-aggregated to one row
    per admission before they meet the code table.
    """
    items = label_match_items(tables).select("itemid").union(
        tables.spark.range(1).select(F.lit(CHEST_TUBE_ITEM).cast("int").alias("itemid"))).distinct()
    events = tables.procedureevents.select(*KEY, "itemid", "starttime")
    placed = (events.join(bounded_broadcast(items, 100_000), "itemid", "left_semi")
              .groupBy(*KEY).agg(F.min("starttime").alias("procedure_time")))
    coded = chest_tube_admissions(tables).select(*KEY)
    return placed.join(coded, KEY, "left_semi")


def reference_times(tables: Tables, cohort: DataFrame | None = None) -> DataFrame:
    """Anchor each cohort admission: placement time for cases, admission + 24 h otherwise."""
    cohort = cohort_build(tables) if cohort is None else cohort
    admit = tables.admissions.groupBy(*KEY).agg(F.min("admittime").alias("admittime"))
    placed = procedure_time(tables)
    anchored = (cohort.select(*KEY, "label")
                .join(admit, KEY, "left")
                .join(placed, KEY, "left"))
    ref = F.when(F.col("label") == 1, F.col("procedure_time")).otherwise(
        F.col("admittime") + F.expr(f"INTERVAL {CONTROL_ANCHOR_HOURS} HOURS"))
    return (anchored.withColumn("reference_time", ref)
            .filter(F.col("reference_time").isNotNull())
            .select(*KEY, "label", "admittime", "reference_time"))


def anchor_rule_check(tables: Tables) -> DataFrame:
    """Anchors earlier than three hours after admission."""
    ref = reference_times(tables)
    return (ref.filter(F.col("reference_time") < F.col("admittime") + F.expr("INTERVAL 3 HOURS"))
            .select(*KEY, "label", hours_between("admittime", "reference_time").alias("hours_after_admit")))


def measurement_rows(tables: Tables) -> DataFrame:
    """Vital chart rows and blood-gas lab rows with a usable value, tagged by variable."""
    vit = (tables.chartevents.select(*MEASUREMENT_COLUMNS)
           .filter(F.col("itemid").isin(list(VITAL_ITEMS)) & F.col("valuenum").isNotNull()
                   & ~F.isnan("valuenum") & F.col("hadm_id").isNotNull())
           .withColumn("data_type", F.lit("vital")))
    lab = (tables.labevents.select(*MEASUREMENT_COLUMNS)
           .filter(F.col("itemid").isin(list(LAB_ITEMS)) & F.col("valuenum").isNotNull()
                   & ~F.isnan("valuenum") & F.col("hadm_id").isNotNull())
           .withColumn("data_type", F.lit("abg")))
    return vit.unionByName(lab).withColumn("var_name", variable_of("itemid"))


def lookback_join(measurements: DataFrame, anchors: DataFrame, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Measurements of the same admission inside ``[anchor - hours, anchor]`` (both ends kept)."""
    a = bounded_broadcast(anchors.select(*KEY, "reference_time", "label")).alias("a")
    m = measurements.alias("m")
    window = F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")
    cond = ((F.col("m.subject_id") == F.col("a.subject_id")) & (F.col("m.hadm_id") == F.col("a.hadm_id"))
            & (F.col("m.charttime") >= F.col("a.reference_time") - window)
            & (F.col("m.charttime") <= F.col("a.reference_time")))
    return m.join(a, cond, "inner").select(
        F.col("m.subject_id").alias("subject_id"), F.col("m.hadm_id").alias("hadm_id"),
        "m.charttime", "m.itemid", "m.valuenum", "m.var_name", "m.data_type", "a.reference_time",
        minutes_between(F.col("m.charttime"), F.col("a.reference_time")).alias("minutes_before_ref"),
        F.col("a.label").alias("label"))


def lookback_measurements(tables: Tables) -> DataFrame:
    """Long table of every vital and blood-gas value in the lookback before each anchor."""
    return lookback_join(measurement_rows(tables), reference_times(tables))


def extract_summary(long: DataFrame) -> DataFrame:
    """Records and distinct entities per variable, plus a total row (variable null)."""
    counts = [F.count(F.lit(1)).alias("records"), F.count_distinct("subject_id", "hadm_id").alias("entities")]
    total = long.agg(*counts).select(F.lit(None).cast("string").alias("var_name"), "records", "entities")
    return long.groupBy("var_name").agg(*counts).unionByName(total)


def write_extraction(tables: Tables, out_dir: str) -> DataFrame:
    """Write the long measurement table and its summary; return the written table."""
    long = written(lookback_measurements(tables), f"{out_dir}/lookback_measurements", partition_by=["data_type"])
    write_table(extract_summary(long), f"{out_dir}/extract_summary")
    return long


def item_to_variable(tables: Tables) -> DataFrame:
    """Every item code of the measurement tables with its model variable name."""
    items = tables.chartevents.select("itemid").union(tables.labevents.select("itemid")).distinct()
    return items.select("itemid", variable_of("itemid").alias("var_name"))


def distinct_keys(tables: Tables) -> DataFrame:
    return chest_tube_admissions(tables)


# Plain (spark, folder) entry points.
def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def run_scan_vitals(spark, root):
    return scan_vitals(_t(spark, root))


def run_scan_labs(spark, root):
    return scan_labs(_t(spark, root))


def run_scan_admissions(spark, root):
    return scan_admissions(_t(spark, root))


def run_cohort_semijoin(spark, root):
    return cohort_semijoin(_t(spark, root))


def run_label_match_items(spark, root):
    return label_match_items(_t(spark, root))


def run_procedure_time(spark, root):
    return procedure_time(_t(spark, root))


def run_reference_times(spark, root):
    return reference_times(_t(spark, root))


def run_anchor_rule_check(spark, root):
    return anchor_rule_check(_t(spark, root))


def run_lookback_measurements(spark, root):
    return write_extraction(_t(spark, root), run_dir(spark, "lookback_measurements"))


def run_extract_summary(spark, root):
    return extract_summary(lookback_measurements(_t(spark, root)))


def run_item_to_variable(spark, root):
    return item_to_variable(_t(spark, root))


def run_distinct_keys(spark, root):
    return distinct_keys(_t(spark, root))
