"""Typed access to the clinical source tables.

Every table is read from ``<root>/<name>.parquet``.  Reads are lazy: column
pruning and predicate pushdown happen when a plan selects and filters the
frame, so callers should filter on ``itemid``/``valuenum`` before anything
else touches the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["subject_id", "hadm_id"]

CHART_COLUMNS = [
    "subject_id", "hadm_id", "stay_id", "charttime", "storetime", "itemid",
    "value", "valuenum", "valueuom", "warning",
]

LAB_COLUMNS = [
    "labevent_id", "subject_id", "hadm_id", "specimen_id", "itemid", "charttime",
    "storetime", "value", "valuenum", "valueuom", "ref_range_lower",
    "ref_range_upper", "flag", "priority", "comments",
]

PROCEDURE_EVENT_COLUMNS = [
    "subject_id", "hadm_id", "stay_id", "orderid", "starttime", "endtime",
    "storetime", "itemid", "value", "valueuom", "location", "statusdescription",
]


def is_finite(col: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def child_folders(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the finished folders (those with a success marker) inside ``path``; None if ``path`` is no folder.

    Works on any file system that Spark can open.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder) or not fs.getFileStatus(folder).isDirectory():
        return None
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [s.getPath().getName() for s in fs.listStatus(folder)
            if s.isDirectory() and fs.exists(marker(s.getPath(), "_SUCCESS"))]


@dataclass(frozen=True)
class Tables:
    """Named parquet tables under one folder."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    # Accessors for the tables the pipelines use; each one is a plain scan.
    @property
    def admissions(self) -> DataFrame:
        return self.read("admissions")

    @property
    def chartevents(self) -> DataFrame:
        return self.read("chartevents")

    @property
    def labevents(self) -> DataFrame:
        return self.read("labevents")

    @property
    def procedureevents(self) -> DataFrame:
        return self.read("procedureevents")

    @property
    def procedures_icd(self) -> DataFrame:
        return self.read("procedures_icd")

    @property
    def diagnoses_icd(self) -> DataFrame:
        return self.read("diagnoses_icd")

    @property
    def cxr_labels(self) -> DataFrame:
        return self.read("cxr_labels")

    @property
    def d_items(self) -> DataFrame:
        return self.read("d_items")

    def cohort_list(self, name: str) -> DataFrame:
        """One of the hand-made cohort lists: ``gold``, ``clean`` or ``silver``."""
        return self.read(f"cohort_{name}")
