"""Prepares a text corpus for training: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; ``run`` writes each result as Parquet under the cluster's
shared folder and hands it to the next step.  All steps but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.llm.common import stored
from vitalscope.llm.lines import dedup_lines
from vitalscope.llm.mixing import mix
from vitalscope.llm.near_duplicates import near_duplicates
from vitalscope.llm.packing import pack, tokenizer_file
from vitalscope.llm.quality import score_quality

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    scores = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(scores.where("score >= 0.5").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without lines that are like an earlier one; n_chars follows the text."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (shingle similarity of at least 0.8)."""
    kept = near_duplicates(docs, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number of times."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    taken = mix(docs).select("doc_id", times.alias("times")).where("times > 0")
    return docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' ids in sequences of at most 2048 tokens."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
