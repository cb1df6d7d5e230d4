"""Validation and deduplication of the raw clinical tables.

Each function returns a clean relation and, where rows are rejected, a
quarantine relation; the ``write_*`` helpers persist both.  Deduplication is
a grouped reduction (``max_by``/``min_by`` over a total order), so merging
the same rows in any split or order gives the same table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import hours_between
from .sinks import write_table, written
from .tables import LAB_COLUMNS, PROCEDURE_EVENT_COLUMNS, Tables, child_folders

ADMISSION_COLUMNS = ["subject_id", "hadm_id", "admittime", "dischtime"]


def validate_admissions(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """(all admissions with status and length of stay, rows whose status is not ok)."""
    adm = tables.admissions.dropDuplicates(["hadm_id"])
    status = (F.when(F.col("dischtime").isNull(), "no_discharge")
              .when(F.col("dischtime") < F.col("admittime"), "inverted").otherwise("ok"))
    out = adm.select(*ADMISSION_COLUMNS, status.alias("status"))
    out = out.withColumn("los_hours", F.when(F.col("status") == "ok", hours_between("admittime", "dischtime")))
    return out, out.filter(F.col("status") != "ok")


def write_admissions(tables: Tables, out_dir: str) -> DataFrame:
    """Write all admissions with their status, and those that are not ok apart; return the former."""
    valid, bad = validate_admissions(tables)
    write_table(bad, f"{out_dir}/admissions_quarantine")
    return written(valid, f"{out_dir}/admissions_validated")


def lab_result_dedup(labs: DataFrame) -> DataFrame:
    """One row per result (specimen, item, chart time, value): the earliest stored copy."""
    result_key = ["specimen_id", "itemid", "charttime", "value"]
    order = F.struct(F.col("storetime").isNull(), F.col("storetime"), F.col("labevent_id"))
    return (labs.groupBy(*result_key)
            .agg(F.min_by(F.struct(*[F.col(c) for c in LAB_COLUMNS]), order).alias("r"),
                 F.count(F.lit(1)).alias("copies"))
            .select(*[F.col(f"r.{c}").alias(c) for c in LAB_COLUMNS], "copies"))


def lab_abnormal_rate(dedup: DataFrame) -> DataFrame:
    return dedup.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("flag") == "abnormal").alias("abnormal"),
        F.count_if(F.col("valuenum").isNull()).alias("text_only"),
    ).select("itemid", "results", "abnormal", (F.col("abnormal") / F.col("results")).alias("abnormal_share"),
             "text_only")


def current_orders(events: DataFrame) -> DataFrame:
    """Current state per order: latest storetime, then latest start, then latest end (nulls lowest).

    The remaining columns complete the order so that the choice is total and
    any split, order or repetition of the input gives the same row.
    """
    cols = PROCEDURE_EVENT_COLUMNS
    rest = [c for c in cols if c not in ("storetime", "starttime", "endtime")]
    order = F.struct(*[F.col(c) for c in ["storetime", "starttime", "endtime", *rest]])
    return (events.groupBy("orderid").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def _latest_version(spark: SparkSession, table_dir: str) -> int:
    names = child_folders(spark, table_dir) or []
    return max((int(m.group(1)) for n in names if (m := re.fullmatch(r"version=(\d+)", n))), default=-1)


def upsert_orders(spark: SparkSession, updates: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``updates`` into the current-state table kept as numbered snapshots under ``table_dir``.

    A new snapshot ``version=N+1`` holds the merge of snapshot N and the
    updates; re-running with the same updates writes an identical snapshot.
    Snapshots that a failed run left unfinished are passed over and replaced.
    """
    last = _latest_version(spark, table_dir)
    merged_input = updates.select(*PROCEDURE_EVENT_COLUMNS)
    if last >= 0:
        merged_input = spark.read.parquet(f"{table_dir}/version={last}").unionByName(merged_input)
    path = write_table(current_orders(merged_input), f"{table_dir}/version={last + 1}")
    return spark.read.parquet(path)

