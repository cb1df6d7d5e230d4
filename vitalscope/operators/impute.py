"""Chained-equation (MICE) imputation from distributed Gram matrices.

Each row carries its current values for every imputation run side by side
(``_x`` holds runs x features), so one pass over the table serves all runs.
A round is two distributed steps and one small driver step:

1. ``mapInPandas`` builds, per partition, the Gram matrices ``sum z z'`` of
   ``z = (1, x_1..x_p)`` over the rows where a target was observed.  Targets
   whose observed rows are the same set (all statistics of one series, say)
   share one matrix, so the partial result is runs x mask-groups x
   (p+1)(p+2)/2 numbers (upper triangles) however many rows the partition
   holds; the partials are summed
   by a grouped vector aggregation.
2. The driver solves the (p+1)x(p+1) ridge systems: its memory grows with
   the feature count, never with the rows.
3. ``mapInPandas`` applies the new coefficients to every row (a matrix
   product per batch) and redraws the missing cells, with posterior noise
   seeded from the row key, so the result does not depend on partitioning.

Rounds update all targets from the previous round's values (Jacobi order).
Each round's table is cached for the next and the one before it is released
only after the next Gram job has filled that cache; lineage is cut with a
reliable ``checkpoint()`` every few rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ..session import ensure_checkpoint_dir

RIDGE = 1.0
CHECKPOINT_EVERY = 3
# Working-table partitions hold about this many bytes of imputation state.
PARTITION_BYTES = 128 << 20
_MASK64 = (1 << 64) - 1


def _mix(z: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    z = z + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _normal(h: np.ndarray, salt: int) -> np.ndarray:
    """Standard-normal draw per row from the row hash and a salt (Box-Muller)."""
    a = _mix(h ^ np.uint64(salt & _MASK64))
    b = _mix(a ^ np.uint64(0xD1B54A32D192ED03))
    u1 = ((a >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)
    u2 = (b >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)


def _mask_groups(df: DataFrame, keys: Sequence[str], feats: Sequence[str], targets: list[int]) -> list[list[int]]:
    """Targets grouped by identical observed-row sets, from two key-hash fingerprints per column."""
    h1 = F.pmod(F.xxhash64(*keys), F.lit(2147483647))
    h2 = F.pmod(F.xxhash64(*keys, F.lit("mask")), F.lit(2147483629))
    exprs = []
    for j in targets:
        obs = F.col(feats[j]).isNotNull()
        exprs += [F.sum(F.when(obs, h1).otherwise(0)).alias(f"a{j}"), F.sum(F.when(obs, h2).otherwise(0)).alias(f"b{j}"),
                  F.count_if(obs).alias(f"c{j}")]
    row = df.agg(*exprs).first()
    groups: dict[tuple, list[int]] = {}
    for j in targets:
        groups.setdefault((row[f"a{j}"], row[f"b{j}"], row[f"c{j}"]), []).append(j)
    return list(groups.values())


def _gram_partials(p: int, runs: int, reps: list[int]):
    """Per-partition Gram sums, one row per (run, mask group); the matrices are
    symmetric, so only the upper triangle is sent."""
    upper = np.triu_indices(p + 1)

    def fn(batches):
        acc = np.zeros((runs, len(reps), p + 1, p + 1))
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            x = np.stack(pdf["_x"].to_numpy()).reshape(n, runs, p)
            o = np.stack(pdf["_o"].to_numpy()).astype(bool)
            for r in range(runs):
                z = np.hstack([np.ones((n, 1)), x[:, r, :]])
                for g, rep in enumerate(reps):
                    zm = z[o[:, rep]]
                    acc[r, g] += zm.T @ zm
        yield pd.DataFrame({"run": np.repeat(np.arange(runs), len(reps)).astype(np.int32),
                            "grp": np.tile(np.arange(len(reps)), runs).astype(np.int32),
                            "gram": [acc[r, g][upper] for r in range(runs) for g in range(len(reps))]})
    return fn


def _symmetric(upper: np.ndarray, k: int) -> np.ndarray:
    """The k x k symmetric matrix whose upper triangle (row-major) is ``upper``."""
    m = np.zeros((k, k))
    m[np.triu_indices(k)] = upper
    return m + np.triu(m, 1).T


def _solve(grams: dict[tuple[int, int], np.ndarray], groups: list[list[int]], p: int, runs: int):
    """Coefficient matrices W[run] ((p+1) x p, identity for non-targets) and noise scales."""
    w = np.zeros((runs, p + 1, p))
    sigma = np.zeros((runs, p))
    for j in range(p):
        w[:, j + 1, j] = 1.0
    for r in range(runs):
        for g, members in enumerate(groups):
            gram = grams[(r, g)]
            n = gram[0, 0]
            for j in members:
                idx = [0] + [k + 1 for k in range(p) if k != j]
                if n <= 0:
                    continue
                # On standardised columns, so that the ridge weighs all of them alike.
                mean = gram[0, 1:] / n
                cov = gram[1:, 1:] / n - np.outer(mean, mean)
                scale = np.sqrt(np.maximum(np.diag(cov), 0.0))
                scale[scale <= 1e-9 * np.maximum(np.abs(mean), 1.0)] = 1.0
                corr = cov / np.outer(scale, scale)
                rest = [k for k in range(p) if k != j]
                inner = corr[np.ix_(rest, rest)]
                beta = np.linalg.solve(inner + RIDGE * np.eye(p - 1), corr[rest, j])
                left = corr[j, j] - 2 * beta @ corr[rest, j] + beta @ inner @ beta
                weight = beta * scale[j] / scale[rest]
                w[r, :, j] = 0.0
                w[r, idx, j] = [mean[j] - weight @ mean[rest], *weight]
                sigma[r, j] = scale[j] * float(np.sqrt(max(left, 0.0)))
    return w, sigma


def _update(p: int, runs: int, w: np.ndarray, sigma: np.ndarray, targets: list[int], floor: float | None,
            noise: bool, seed: int, it: int):
    tmask = np.zeros(p, dtype=bool)
    tmask[targets] = True

    def fn(batches):
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                yield pdf
                continue
            x = np.stack(pdf["_x"].to_numpy()).reshape(n, runs, p).copy()
            o = np.stack(pdf["_o"].to_numpy()).astype(bool)
            h = pdf["_h"].to_numpy().astype(np.int64).view(np.uint64)
            fill = ~o & tmask[None, :]
            for r in range(runs):
                z = np.hstack([np.ones((n, 1)), x[:, r, :]])
                pred = z @ w[r]
                if noise:
                    for j in targets:
                        salt = ((seed * 1_000_003 + it) * 131 + r) * 100_003 + j
                        pred[:, j] += sigma[r, j] * _normal(h, salt)
                if floor is not None:
                    pred = np.maximum(pred, floor)
                x[:, r, :] = np.where(fill, pred, x[:, r, :])
            out = pdf.copy()
            out["_x"] = list(x.reshape(n, runs * p))
            yield out
    return fn


def mice(df: DataFrame, keys: Sequence[str], features: Sequence[str], n_imputations: int = 5,
         max_iter: int = 10, floor: float | None = 0.0, seed: int = 42, noise: bool = True) -> DataFrame:
    """Impute ``features`` of ``df`` by chained equations; other columns pass through.

    Features without missing values are left alone; each imputed cell is the
    average over ``n_imputations`` runs, floored at ``floor`` when given.
    With ``noise=False`` the runs are identical and one is computed.
    """
    feats = list(features)
    p = len(feats)
    runs = max(n_imputations, 1) if noise else 1
    spark = df.sparkSession
    others = [c for c in df.columns if c not in feats]
    stats = df.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(feats)],
                   *[F.count_if(F.col(f).isNull()).alias(f"z{i}") for i, f in enumerate(feats)]).first()
    means = [stats[f"m{i}"] for i in range(p)]
    targets = [i for i in range(p) if stats[f"z{i}"] > 0 and means[i] is not None]
    if not targets:
        return df
    ensure_checkpoint_dir(spark)
    groups = _mask_groups(df, keys, feats, targets)
    reps = [g[0] for g in groups]
    start = [F.coalesce(F.col(f).cast("double"), F.lit(float(means[i]) if means[i] is not None else 0.0))
             for i, f in enumerate(feats)]
    cur = df.select(*others, F.xxhash64(*keys).alias("_h"),
                    F.array(*[F.col(f).isNotNull() for f in feats]).alias("_o"),
                    F.flatten(F.array_repeat(F.array(*start), runs)).alias("_x"))
    # One row per entity: size partitions by the state a row carries, not by the upstream shuffle.
    rows_per_part = max(1, PARTITION_BYTES // (8 * p * runs + 16 * p + 64))
    want = max(1, math.ceil(stats["_n"] / rows_per_part))
    have = cur.rdd.getNumPartitions()
    cur = (cur.coalesce(want) if want < have else cur).cache()
    gram_schema = StructType([StructField("run", IntegerType()), StructField("grp", IntegerType()),
                              StructField("gram", ArrayType(DoubleType()))])
    prev = None
    for it in range(max_iter):
        partial = cur.select("_o", "_x").mapInPandas(_gram_partials(p, runs, reps), gram_schema)
        summed = (partial.groupBy("run", "grp").agg(Summarizer.sum(array_to_vector("gram")).alias("g"))
                  .select("run", "grp", vector_to_array("g").alias("g")).collect())
        grams = {(r["run"], r["grp"]): _symmetric(np.array(r["g"]), p + 1) for r in summed}
        if prev is not None:
            # The Gram job has just cached every block of ``cur``; its parent can go.
            prev.unpersist()
        w, sigma = _solve(grams, groups, p, runs)
        nxt = cur.mapInPandas(_update(p, runs, w, sigma, targets, floor, noise, seed, it), cur.schema)
        # Each round reads the previous one once; a lost cached block is recomputed
        # from the last reliable checkpoint, at most CHECKPOINT_EVERY rounds back.
        nxt = nxt.checkpoint() if (it + 1) % CHECKPOINT_EVERY == 0 else nxt.cache()
        prev, cur = cur, nxt
    # Observed cells never change, so complete columns come back as they went in (as double).
    avg = [sum((F.col("_x")[r * p + i] for r in range(runs)), F.lit(0.0)) / F.lit(float(runs)) for i in range(p)]
    outs = {f: avg[i].alias(f) for i, f in enumerate(feats)}
    return cur.select(*[outs[c] if c in outs else F.col(c) for c in df.columns])
