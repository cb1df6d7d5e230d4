"""Structured Streaming jobs over the charting and lab feeds.

* ``ingest_chart_stream``: schema-on-read, validation, quarantine, exact
  deduplication and append to a clean table partitioned by chart month.  Each
  micro-batch is anti-joined against the clean table's affected months only,
  so a replayed batch (after a failure) or a restart from a new checkpoint
  never appends a row twice.
* ``vitals_hourly_stream``: hourly per-admission, per-item roll-up that is
  updated as late rows arrive.  The rows are kept in such a table too, not in
  the stream's state.  Each batch appends the new values of the hours it
  touches, and the current value of a group is the one over the most rows.
* ``lookback_stream``: chart and lab streams joined to the static anchors
  with the lookback band, written through the exactly-once file sink.

A micro-batch takes files up to a number of bytes, so that many small files don't
become as many batches; ``max_files_per_trigger`` bounds it by files instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.items import LAB_ITEMS, VITAL_ITEMS, variable_of
from ..plans.extraction import lookback_join, reference_times
from ..sources.sinks import write_table
from ..sources.tables import CHART_COLUMNS, Tables, child_folders, is_finite

CHART_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()), T.StructField("hadm_id", T.LongType()),
    T.StructField("stay_id", T.LongType()), T.StructField("charttime", T.TimestampNTZType()),
    T.StructField("storetime", T.TimestampNTZType()), T.StructField("itemid", T.IntegerType()),
    T.StructField("value", T.StringType()), T.StructField("valuenum", T.DoubleType()),
    T.StructField("valueuom", T.StringType()), T.StructField("warning", T.IntegerType()),
])

LAB_SCHEMA = T.StructType([
    T.StructField("labevent_id", T.LongType()), T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()), T.StructField("specimen_id", T.LongType()),
    T.StructField("itemid", T.IntegerType()), T.StructField("charttime", T.TimestampNTZType()),
    T.StructField("storetime", T.TimestampNTZType()), T.StructField("value", T.StringType()),
    T.StructField("valuenum", T.DoubleType()), T.StructField("valueuom", T.StringType()),
    T.StructField("ref_range_lower", T.DoubleType()), T.StructField("ref_range_upper", T.DoubleType()),
    T.StructField("flag", T.StringType()), T.StructField("priority", T.StringType()),
    T.StructField("comments", T.StringType()),
])

LATE_HOURS = 1
#: Files of a micro-batch, in bytes.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """Stream the parquet files of ``source``: a folder (whatever its name), or ``folder/pattern`` to pick files."""
    directory, _, pattern = source.rpartition("/")
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if child_folders(spark, source) is None:
        return reader.option("pathGlobFilter", pattern).parquet(directory)
    return reader.parquet(source)


def valid_chart_row() -> F.Column:
    """Known admission, a finite number or none, and a charted value with a non-blank character."""
    value_ok = F.col("value").isNotNull() & F.col("value").rlike(r"\S")
    num_ok = F.col("valuenum").isNull() | is_finite("valuenum")
    return F.col("hadm_id").isNotNull() & num_ok & value_ok


def hour_of(time: str) -> F.Column:
    """Start of the hour as charted, without passing through the session's time zone."""
    return F.col(time) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.extract(F.lit("SECOND"), F.col(time)))


def of_months(rows: DataFrame, path: str) -> DataFrame:
    """The part of the table at ``path``, partitioned by ``chart_month``, for the months of ``rows``; no other months are read."""
    months = [r["chart_month"] for r in rows.select("chart_month").distinct().collect()]
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table.filter(F.col("chart_month").isin(months) | F.col("chart_month").isNull())


def append_new(rows: DataFrame, path: str) -> None:
    """Append the chart rows that the table at ``path``, partitioned by ``chart_month``, doesn't hold yet."""
    new = rows
    if child_folders(rows.sparkSession, path) is not None:
        seen = of_months(rows, path).select(*CHART_COLUMNS)
        new = rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in CHART_COLUMNS], "left_anti")
    new.hint("rebalance", "chart_month").write.mode("append").partitionBy("chart_month").parquet(path)


def ingest_chart_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream until the source is drained; return the clean table."""
    clean_path = f"{out_dir}/clean"
    quarantine_path = f"{out_dir}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        late = F.coalesce(F.col("storetime") > F.col("charttime") + F.expr(f"INTERVAL {LATE_HOURS} HOURS"), F.lit(False))
        rows = (batch.dropDuplicates(CHART_COLUMNS).withColumn("_ok", F.coalesce(valid_chart_row(), F.lit(False)))
                .withColumn("chart_month", F.trunc("charttime", "month"))).cache()
        append_new(rows.filter(~F.col("_ok")).drop("_ok").withColumn("batch_id", F.lit(batch_id)), quarantine_path)
        append_new(rows.filter("_ok").drop("_ok").withColumn("is_late", late), clean_path)
        rows.unpersist()

    q = (_stream(spark, source, CHART_SCHEMA, max_files_per_trigger).writeStream
         .foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(clean_path).select(*CHART_COLUMNS, "is_late")


def vitals_hourly_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly roll-up of vital items per admission; returns the current value of every group."""
    rows_path, updates_path = f"{out_dir}/hourly_rows", f"{out_dir}/hourly_updates"
    group = ["hadm_id", "itemid", "hour"]
    vitals = (_stream(spark, source, CHART_SCHEMA, max_files_per_trigger)
              .filter(F.col("itemid").isin(list(VITAL_ITEMS)) & F.col("hadm_id").isNotNull() & is_finite("valuenum")))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(CHART_COLUMNS).withColumn("chart_month", F.trunc("charttime", "month")).cache()
        append_new(rows, rows_path)
        touched = rows.select("hadm_id", "itemid", hour_of("charttime").alias("hour")).distinct()
        known = of_months(rows, rows_path).withColumn("hour", hour_of("charttime"))
        hourly(known.join(touched, group, "left_semi")).write.mode("append").parquet(updates_path)
        rows.unpersist()

    q = (vitals.writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_hourly(spark.read.parquet(updates_path))


def hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hadm_id", "itemid", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valuenum").alias("total"),
        F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"))


def current_hourly(updates: DataFrame) -> DataFrame:
    """Rows are only ever added, so a group's latest update is the one with the highest ``n``."""
    latest = updates.groupBy("hadm_id", "itemid", "hour").agg(F.max(F.struct("n", "total", "min_value", "max_value")).alias("r"))
    return latest.select("hadm_id", "itemid", F.col("hour").cast("timestamp_ntz").alias("hour"),
                         F.col("r.n").alias("n"), (F.col("r.total") / F.col("r.n")).alias("mean_value"),
                         F.col("r.min_value").alias("min_value"), F.col("r.max_value").alias("max_value"))


def lookback_stream(spark: SparkSession, tables: Tables, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the lookback rows of arriving chart and lab rows; return the long table."""
    anchors_path = write_table(reference_times(tables), f"{out_dir}/anchors")
    anchors = spark.read.parquet(anchors_path)
    cols = ["subject_id", "hadm_id", "charttime", "itemid", "valuenum"]
    usable = F.col("valuenum").isNotNull() & ~F.isnan("valuenum") & F.col("hadm_id").isNotNull()
    vit = (_stream(spark, f"{tables.root}/chartevents.parquet", CHART_SCHEMA, max_files_per_trigger)
           .select(*cols).filter(F.col("itemid").isin(list(VITAL_ITEMS)) & usable)
           .withColumn("data_type", F.lit("vital")))
    lab = (_stream(spark, f"{tables.root}/labevents.parquet", LAB_SCHEMA, max_files_per_trigger)
           .select(*cols).filter(F.col("itemid").isin(list(LAB_ITEMS)) & usable)
           .withColumn("data_type", F.lit("abg")))
    rows = vit.unionByName(lab).withColumn("var_name", variable_of("itemid"))
    joined = lookback_join(rows, anchors)
    sink = f"{out_dir}/lookback"
    q = (joined.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink)


# --- (spark, folder) entry points --------------------------------------------
def run_chart_stream_ingest(spark, root):
    from ..session import run_dir
    d = run_dir(spark, "chart_stream_ingest")
    return ingest_chart_stream(spark, f"{root}/chartevents.parquet", d, f"{d}/_checkpoint")


def run_vitals_hourly_stream(spark, root):
    from ..session import run_dir
    d = run_dir(spark, "vitals_hourly_stream")
    return vitals_hourly_stream(spark, f"{root}/chartevents.parquet", d, f"{d}/_checkpoint")


def run_lookback_stream(spark, root):
    from ..session import run_dir
    d = run_dir(spark, "lookback_stream")
    return lookback_stream(spark, Tables(spark, root), d, f"{d}/_checkpoint")
