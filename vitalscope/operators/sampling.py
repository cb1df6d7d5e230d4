"""Seeded exact-size sampling without replacement.

Rows are ordered by a seeded 64-bit hash of their key.  ``exact_sample``
keeps the ``n`` smallest hashes with a distributed running count (no global
sort into one task, no driver collect), so ``n`` may grow with the table.
``sample_rows`` is for a small, fixed ``k`` where the cap is the feature;
it is a top-k (each task keeps k rows, the merge sees k per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rankstats import cumulative_counts


def seeded_hash(cols: Sequence[str], seed: int):
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def exact_sample(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df`` chosen by seeded hash order (keys unique)."""
    if n <= 0:
        return df.limit(0)
    h = df.withColumn("_h", seeded_hash(key_cols, seed))
    # Running count in ascending hash order: descending order of -hash.
    counts = h.groupBy((-F.col("_h")).alias("_s")).agg(F.count(F.lit(1)).alias("pos")) \
        .withColumn("neg", F.lit(0).cast("long"))
    cum = cumulative_counts(counts, "_s").select((-F.col("_s")).alias("_h"), "cum_pos", "pos")
    # Rows sharing a hash value are ordered by key (hash collisions are rare and tiny).
    w = Window.partitionBy("_h").orderBy(*key_cols)
    joined = h.join(cum, "_h", "inner").withColumn("_within", F.row_number().over(w))
    keep = F.col("cum_pos") - F.col("pos") + F.col("_within") <= F.lit(n)
    return joined.filter(keep).drop("_h", "cum_pos", "pos", "_within")


def sample_rows(df: DataFrame, k: int = 500, seed: int = 42) -> DataFrame:
    """At most ``k`` rows drawn without replacement, the same rows for the same seed and input."""
    cols = df.columns
    return df.orderBy(seeded_hash(cols, seed), *cols).limit(k)
