"""Grouped fold assignment and fold-local feature scaling.

``group_kfold`` ranks groups by size (largest first, ties by id) and deals
them round-robin into k folds; with sizes in descending order every fold's
row count stays within the largest group's size of every other fold.  The
rank is computed with the distributed running count of ``rankstats``, so no
step collects the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rankstats import cumulative_counts


def group_kfold(rows: DataFrame, group_col: str, k: int = 5) -> DataFrame:
    """``rows`` plus ``fold`` in 0..k-1; all rows of a group share a fold."""
    sizes = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("_size"))
    # Position of each group in (size desc, id asc) order: groups of larger size
    # come first, then groups of the same size with a smaller id.
    per_size = sizes.groupBy(F.col("_size").alias("_s")).agg(F.count(F.lit(1)).alias("pos")) \
        .withColumn("neg", F.lit(0).cast("long"))
    before_size = cumulative_counts(per_size, "_s").select(
        F.col("_s").alias("_size"), (F.col("cum_pos") - F.col("pos")).alias("_before"))
    within = sizes.select("_size", (-F.col(group_col)).alias("_neg_id"), F.lit(1).cast("long").alias("pos"),
                          F.lit(0).cast("long").alias("neg"))
    within_rank = cumulative_counts(within, "_neg_id", ["_size"]).select(
        "_size", (-F.col("_neg_id")).alias(group_col), F.col("cum_pos").alias("_rank_in_size"))
    ranked = within_rank.join(before_size, "_size", "inner").select(
        group_col, ((F.col("_before") + F.col("_rank_in_size") - 1) % k).cast("int").alias("fold"))
    return rows.join(ranked, group_col, "inner")


def fold_local_standardise(long: DataFrame, keys: Sequence[str], fold_col: str = "fold",
                           k: int = 5) -> DataFrame:
    """Mean-impute and standardise ``(keys, fold, feature, value)`` with statistics of the other folds.

    Each row contributes to the statistics of the k-1 folds it is not in (a
    bounded k-1 fold expansion), giving one small stats table keyed by
    ``(held-out fold, feature)``.
    """
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col(fold_col))
    train = long.select("feature", "value", F.explode(others).alias("_held"))
    stats = train.groupBy("_held", F.col("feature").alias("_feature")).agg(
        F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    cond = (F.col(fold_col) == F.col("_held")) & (F.col("feature") == F.col("_feature"))
    joined = long.join(F.broadcast(stats), cond, "left")
    x = F.coalesce(F.col("value"), F.col("mu"))
    val = F.when(F.col("mu").isNull(), F.lit(None).cast("double")) \
        .when(F.col("sd") == 0, F.lit(0.0)).otherwise((x - F.col("mu")) / F.col("sd"))
    return joined.select(*keys, fold_col, "feature", val.alias("value"))
