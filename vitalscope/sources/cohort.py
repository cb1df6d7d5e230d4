"""Cohort lists: loading, auditing and rule-based derivation.

A cohort key is the admission ``(subject_id, hadm_id)``.  The three hand-made
lists carry a label each: case (``gold``, 1), control (``clean``, 0) and weak
label (``silver``, -1).  Lists repeat keys, list keys twice and name admissions
that do not exist; ``cohort_build`` resolves all three deterministically and
quarantines unknown keys instead of dropping them silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sinks import write_table, written
from .tables import KEY, Tables

# (list name, label, priority when a key sits in several lists)
COHORT_LISTS: list[tuple[str, int, int]] = [("gold", 1, 0), ("clean", 0, 1), ("silver", -1, 2)]


def _all_list_rows(tables: Tables, weak_labels: bool = True) -> DataFrame:
    parts = [
        tables.cohort_list(name).select(*KEY).withColumn("_prio", F.lit(prio)).withColumn("_list", F.lit(name))
        for name, label, prio in COHORT_LISTS if weak_labels or label != -1
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _label_of_priority(prio: str) -> tuple:
    label = F.when(F.col(prio) == 0, 1).when(F.col(prio) == 1, 0).otherwise(-1).cast("int")
    name = F.when(F.col(prio) == 0, "gold").when(F.col(prio) == 1, "clean").otherwise("silver")
    return label, name


def admission_keys(tables: Tables) -> DataFrame:
    """Distinct ``(subject_id, hadm_id)`` pairs of the admissions table."""
    return tables.admissions.select(*KEY).distinct()


@dataclass
class CohortBuild:
    cohort: DataFrame
    quarantine: DataFrame


def build_cohort(tables: Tables, weak_labels: bool = True) -> CohortBuild:
    """Resolve the three lists into one labelled table, one row per key; without ``weak_labels`` that list isn't read.

    A key in several lists keeps the first label in the order gold, clean,
    silver.  Keys missing from admissions go to ``quarantine``.
    """
    resolved = _all_list_rows(tables, weak_labels).groupBy(*KEY).agg(F.min("_prio").alias("_prio"))
    label, name = _label_of_priority("_prio")
    resolved = resolved.select(*KEY, label.alias("label"), name.alias("cohort"))
    known = admission_keys(tables)
    return CohortBuild(
        cohort=resolved.join(known, KEY, "left_semi"),
        quarantine=resolved.join(known, KEY, "left_anti"),
    )


def cohort_build(tables: Tables, weak_labels: bool = True) -> DataFrame:
    return build_cohort(tables, weak_labels).cohort


def write_cohort(tables: Tables, out_dir: str) -> DataFrame:
    """Write the cohort table, the quarantined keys and the per-label counts; return the written cohort."""
    b = build_cohort(tables)
    cohort = written(b.cohort, f"{out_dir}/cohort")
    write_table(b.quarantine, f"{out_dir}/cohort_quarantine")
    write_table(cohort.groupBy("label", "cohort").count(), f"{out_dir}/cohort_counts")
    return cohort


def cohort_overlap_audit(tables: Tables) -> DataFrame:
    """Keys repeated within a list, listed in several lists, or unknown to admissions."""
    rows = _all_list_rows(tables)
    per_key = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_join(F.array_sort(F.collect_set("_list")), ",").alias("lists"),
        F.count_distinct("_list").alias("_n_lists"),
    )
    known = admission_keys(tables).withColumn("known", F.lit(True))
    audited = per_key.join(known, KEY, "left").withColumn("known", F.coalesce("known", F.lit(False)))
    flagged = (F.col("copies") > F.col("_n_lists")) | (F.col("_n_lists") > 1) | ~F.col("known")
    return audited.filter(flagged).select(*KEY, "lists", "copies", "known")


def _norm_code(c: str = "icd_code"):
    return F.upper(F.trim(F.col(c)))


def cohort_definition(tables: Tables) -> DataFrame:
    """Derive case / weak-label / control admissions from codes and image labels.

    dx: pneumothorax diagnosis; proc: chest-tube procedure; studies: the
    patient's chest images taken during the admission.  All three are
    per-admission flags built by aggregation, then combined by column logic.
    """
    adm = tables.admissions.select(*KEY, "admittime", "dischtime").groupBy(*KEY).agg(
        F.min("admittime").alias("admittime"), F.max("dischtime").alias("dischtime"))
    dx_code = _norm_code()
    dx = (tables.diagnoses_icd
          .filter(((F.col("icd_version") == 9) & dx_code.startswith("512"))
                  | ((F.col("icd_version") == 10) & (dx_code.startswith("J93") | dx_code.startswith("S270"))))
          .select(*KEY).distinct().withColumn("dx", F.lit(True)))
    proc = (tables.procedures_icd
            .filter((F.col("icd_version") == 9) & _norm_code().isin("3491", "3404"))
            .select(*KEY).distinct().withColumn("proc", F.lit(True)))
    studies = tables.cxr_labels.select("subject_id", "study_time", "pneumothorax")
    a = adm.alias("a")
    s = studies.alias("s")
    in_stay = (F.col("s.subject_id") == F.col("a.subject_id")) & (F.col("s.study_time") >= F.col("a.admittime")) & (
        F.col("a.dischtime").isNull() | (F.col("s.study_time") <= F.col("a.dischtime")))
    study_flags = (a.join(s, in_stay, "inner")
                   .groupBy(F.col("a.subject_id").alias("subject_id"), F.col("a.hadm_id").alias("hadm_id"))
                   .agg(F.lit(True).alias("has_study"),
                        F.max((F.col("s.pneumothorax") == 1.0).cast("int")).alias("_ptx")))
    flags = (adm.select(*KEY)
             .join(dx, KEY, "left").join(proc, KEY, "left").join(study_flags, KEY, "left")
             .select(*KEY,
                     F.coalesce("dx", F.lit(False)).alias("dx"),
                     F.coalesce("proc", F.lit(False)).alias("proc"),
                     F.coalesce("has_study", F.lit(False)).alias("has_study"),
                     F.coalesce(F.col("_ptx") == 1, F.lit(False)).alias("ptx")))
    label = (F.when(F.col("dx") & F.col("proc"), 1)
             .when(F.col("dx") & ~F.col("proc") & F.col("ptx"), -1)
             .when(~F.col("dx") & ~F.col("proc") & F.col("has_study") & ~F.col("ptx"), 0))
    out = flags.withColumn("label", label.cast("int")).filter(F.col("label").isNotNull())
    name = F.when(F.col("label") == 1, "gold").when(F.col("label") == 0, "clean").otherwise("silver")
    return out.select(*KEY, "label", name.alias("cohort"))


def write_cohort_lists(tables: Tables, out_dir: str) -> DataFrame:
    """Write one list per derived cohort (gold, clean, silver); return them with their labels."""
    return written(cohort_definition(tables), f"{out_dir}/derived_cohort", partition_by=["cohort"])
