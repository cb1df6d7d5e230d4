"""Distributed rank statistics: the core behind AUROC, AP, curves and thresholds.

A scored table ``(group..., score, label)`` is first reduced to one row per
distinct ``(group, score)`` with its positive and negative counts (map-side
partial aggregation, so a score value shared by a third of the rows costs one
row).  Running totals down the descending score order are then computed
without a global single-partition window: distinct scores are cut into
range buckets (approximate quantiles of the score), bucket totals give each
bucket an offset, and a window partitioned by ``(group, bucket)`` adds the
local running sum.  Every step is a DataFrame operation, so a lost executor
simply recomputes its part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct (group, score) rows handled by one window task.
ROWS_PER_BUCKET = 1_000_000


def score_counts(scored: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``(groups, score)`` with ``pos``/``neg`` counts (label 1/0)."""
    y = F.col(label).cast("long")
    return scored.groupBy(*groups, score).agg(
        F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg"))


def _bucket_column(counts: DataFrame, score: str, rows_per_bucket: int) -> Column:
    n = counts.count()
    if n <= rows_per_bucket:
        return F.lit(0)
    k = math.ceil(n / rows_per_bucket)
    probs = [i / k for i in range(1, k)]
    cuts = sorted(set(counts.approxQuantile(score, probs, 1.0 / (4 * k))))
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(score)))


def cumulative_counts(counts: DataFrame, score: str, groups: Sequence[str] = (),
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add running totals down the descending score order, per group.

    Output adds ``cum_pos``/``cum_neg`` (rows with score >= this score) and
    ``total_pos``/``total_neg`` (group totals).
    """
    g = list(groups)
    b = counts.withColumn("_bucket", _bucket_column(counts, score, rows_per_bucket))
    per_bucket = b.groupBy(*g, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*g).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "_bucket",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_off_pos"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_off_neg"),
        F.sum("_bp").over(whole).alias("total_pos"),
        F.sum("_bn").over(whole).alias("total_neg"))
    local = Window.partitionBy(*g, "_bucket").orderBy(F.desc(score)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = b.join(offsets, [*g, "_bucket"], "inner")
    return joined.select(
        *g, score, "pos", "neg",
        (F.col("_off_pos") + F.sum("pos").over(local)).alias("cum_pos"),
        (F.col("_off_neg") + F.sum("neg").over(local)).alias("cum_neg"),
        "total_pos", "total_neg")


def ranked(scored: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    return cumulative_counts(score_counts(scored, score, label, groups), score, groups)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def auroc(cum: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Rank AUROC per group (ties count one half); null if a class is empty."""
    g = list(groups)
    part = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)
    agg = cum.groupBy(*g).agg(F.sum(part).alias("_s"), F.first("total_pos").alias("n_pos"),
                              F.first("total_neg").alias("n_neg"))
    val = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_s") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*g, val.alias("auroc"), F.col("n_pos").cast("long").alias("n_pos"),
                      F.col("n_neg").cast("long").alias("n_neg"))


def avg_precision(cum: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Step-wise average precision per group; null without positives."""
    g = list(groups)
    prec = F.col("cum_pos").cast("double") / (F.col("cum_pos") + F.col("cum_neg")).cast("double")
    part = F.col("pos").cast("double") * prec
    agg = cum.groupBy(*g).agg(F.sum(part).alias("_s"), F.first("total_pos").alias("_p"))
    return agg.select(*g, F.when(F.col("_p") > 0, F.col("_s") / F.col("_p").cast("double")).alias("avg_precision"))


def curve_points(cum: DataFrame) -> DataFrame:
    """Per distinct score: precision, recall (= tpr) and fpr of predicting score >= it."""
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return cum.withColumn("precision", _ratio(tp, tp + fp)) \
              .withColumn("recall", _ratio(tp, F.col("total_pos"))) \
              .withColumn("fpr", _ratio(fp, F.col("total_neg")))


def f_beta(precision: Column, recall: Column, beta: float) -> Column:
    b2 = beta * beta
    den = b2 * precision + recall
    return F.when(den != 0, (1 + b2) * precision * recall / den).otherwise(F.lit(0.0))


def midranks(scored: DataFrame, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: its average rank (1 = smallest) among the group's rows."""
    g = list(groups)
    counts = scored.groupBy(*g, score).agg(F.count(F.lit(1)).alias("pos"))
    counts = counts.withColumn("neg", F.lit(0).cast("long"))
    cum = cumulative_counts(counts, score, g)
    # cum_pos counts rows with score >= s; rows below s = total - cum_pos.
    rank = (F.col("total_pos") - F.col("cum_pos")) + (F.col("pos") + 1) / 2.0
    return cum.select(*g, score, rank.alias("rank"))
