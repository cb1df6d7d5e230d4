"""Streaming jobs survive restarts: the drained result never holds a row twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from vitalscope.sources.clinical import current_orders, upsert_orders
from vitalscope.sources.tables import CHART_COLUMNS, Tables
from vitalscope.streaming import ingest as I
from vitalscope.streaming import ingest_sql as IS

from .compare import assert_same, duck


def _split_source(spark, data_dir: str, work: str) -> str:
    """Write the odd chart table as three parquet files arriving one per trigger."""
    src = spark.read.parquet(f"{data_dir}/odd/chartevents.parquet")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=4)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{work}/incoming/part{i}")
    flat = f"{work}/source"
    os.makedirs(flat)
    for i in range(3):
        folder = f"{work}/incoming/part{i}"
        name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        os.link(f"{folder}/{name}", f"{flat}/part-{i}.parquet")
    return flat


def test_ingest_restarts_without_duplicates(spark, data_dir):
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    source = _split_source(spark, data_dir, work)
    out = f"{work}/out"
    I.ingest_chart_stream(spark, source, out, f"{work}/ckpt-a", max_files_per_trigger=1)
    # Same source again under a fresh checkpoint: every file is replayed.
    result = I.ingest_chart_stream(spark, source, out, f"{work}/ckpt-b", max_files_per_trigger=1)
    dup = result.groupBy(*CHART_COLUMNS).count().filter(F.col("count") > 1).count()
    assert dup == 0
    assert_same(result, duck(f"{data_dir}/odd"), IS.CHART_STREAM_INGEST_SQL)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == quarantined.select(*CHART_COLUMNS).distinct().count() > 0
    assert quarantined.filter(F.coalesce(I.valid_chart_row(), F.lit(False))).count() == 0


def test_many_small_files_are_ingested_in_one_batch(spark, data_dir):
    work = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    spark.read.parquet(f"{data_dir}/odd/chartevents.parquet").repartition(12).write.parquet(f"{work}/chart.parquet")
    result = I.ingest_chart_stream(spark, f"{work}/chart.parquet", f"{work}/out", f"{work}/checkpoint")
    assert [f for f in os.listdir(f"{work}/checkpoint/commits") if not f.startswith(".")] == ["0"]
    assert_same(result, duck(f"{data_dir}/odd"), IS.CHART_STREAM_INGEST_SQL)


def test_hourly_values_follow_late_rows_without_state(spark, data_dir):
    work = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    source = _split_source(spark, data_dir, work)
    # The second run has a fresh checkpoint: every file is replayed.
    for checkpoint in ("ckpt-a", "ckpt-b"):
        result = I.vitals_hourly_stream(spark, source, f"{work}/out", f"{work}/{checkpoint}", max_files_per_trigger=1)
        assert_same(result, duck(f"{data_dir}/odd"), IS.VITALS_HOURLY_STREAM_SQL)
        assert not os.path.exists(f"{work}/{checkpoint}/state")


def test_lookback_of_many_small_files_takes_one_batch(spark, data_dir):
    work = tempfile.mkdtemp(prefix="lookback-", dir="/tmp")
    source = f"{data_dir}/odd"
    _as_folder_tables(spark, source, work, [f[:-len(".parquet")] for f in os.listdir(source) if os.path.isfile(f"{source}/{f}") and f.split(".")[0] in (
        "chartevents", "labevents", "admissions", "procedures_icd", "procedureevents", "d_items", "cohort_gold", "cohort_silver", "cohort_clean")])
    result = I.lookback_stream(spark, Tables(spark, work), f"{work}/out", f"{work}/checkpoint")
    assert_same(result, duck(source), IS.LOOKBACK_STREAM_SQL)
    assert [f for f in os.listdir(f"{work}/checkpoint/commits") if not f.startswith(".")] == ["0"]


def _as_folder_tables(spark, source: str, root: str, names) -> None:
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")


def test_streams_read_tables_kept_as_folders(spark, data_dir):
    work = tempfile.mkdtemp(prefix="folders-", dir="/tmp")
    source = f"{data_dir}/odd"
    names = [f[:-len(".parquet")] for f in os.listdir(source) if f.endswith(".parquet")]
    clinical = {"chartevents", "labevents", "admissions", "procedures_icd", "procedureevents", "d_items",
                "cohort_gold", "cohort_silver", "cohort_clean"}
    _as_folder_tables(spark, source, f"{work}/tables", clinical & set(names))
    chart = f"{work}/tables/chartevents.parquet"
    con = duck(source)
    assert_same(I.ingest_chart_stream(spark, chart, f"{work}/a", f"{work}/a/_checkpoint"), con,
                IS.CHART_STREAM_INGEST_SQL)
    assert_same(I.vitals_hourly_stream(spark, chart, f"{work}/b", f"{work}/b/_checkpoint"), con,
                IS.VITALS_HOURLY_STREAM_SQL)
    assert_same(I.lookback_stream(spark, Tables(spark, f"{work}/tables"), f"{work}/c", f"{work}/c/_checkpoint"), con,
                IS.LOOKBACK_STREAM_SQL)


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York.
        row = spark.sql("select timestamp_ntz'2024-03-10 02:30:15.25' as t").select(
            I.hour_of("t").cast("string").alias("hour")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["hour"] == "2024-03-10 02:00:00"


def test_repeated_order_merges_keep_every_order_on_a_uri_path(spark, data_dir):
    table = "file:" + tempfile.mkdtemp(prefix="orders-", dir="/tmp") + "/orders"
    events = spark.read.parquet(f"{data_dir}/odd/procedureevents.parquet")
    even = events.filter(F.col("orderid") % 2 == 0)
    rest = events.filter(F.coalesce(F.col("orderid") % 2 != 0, F.lit(True)))
    upsert_orders(spark, even, table)
    # A snapshot without its success marker is what a failed run leaves behind.
    os.makedirs(f"{table.removeprefix('file:')}/version=1")
    upsert_orders(spark, rest, table)
    merged = upsert_orders(spark, rest, table)
    expected = current_orders(events)
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).isEmpty()
