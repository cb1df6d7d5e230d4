"""Exact top-k inner-product search by a Voronoi partition of the rows.

Sampled rows serve as pivots and every row joins the group of its nearest
pivot.  A group's summary is its radius r: no member scores more than
``query . pivot + |query| * r``.  The pivots are rows themselves, so a query's
k-th best pivot score is a floor for its result, and a query travels only to
groups that can reach its floor.  Inside a group the search is a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalscope.llm.common import stored

#: Pivots at most; rows and queries that one local search holds.
PIVOTS, GROUP_ROWS, GROUP_QUERIES = 512, 8192, 4096


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``key, v``: each component as floor(scale * x); rows with null or non-finite parts are left out."""
    double = F.transform(vector, lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (rows.select(F.col(key).cast("long").alias("key"), double.alias("d")).where("key is not null and d is not null").where(F.forall("d", finite))
            .select("key", F.transform("d", lambda x: F.floor(x * scale)).alias("v")))


def _matrix(vectors: pa.Array | list, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` and ``b``; through doubles where these hold them exactly."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def _nearest(pivots: np.ndarray) -> callable:
    centre, width = pivots.astype(float), pivots.shape[1]
    norms = (centre**2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column(1).to_pylist(), width).astype(float)
            away = norms - 2 * x @ centre.T
            group = away.argmin(1)
            radius = np.sqrt(((x - centre[group])**2).sum(1))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(group), pa.array(radius)], ["key", "v", "group", "radius"])
    return run


def _routes(keys: np.ndarray, pivots: np.ndarray, groups: pd.DataFrame, k: int) -> callable:
    own, width = groups["group"].to_numpy(), pivots.shape[1]
    radius, parts = groups["radius"].to_numpy(), groups["parts"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            q = _matrix(b.column(1).to_pylist(), width).astype(float)
            score = q @ pivots.T.astype(float)
            reach = score[:, own] + np.sqrt((q**2).sum(1))[:, None] * radius
            score[b.column(0).to_numpy()[:, None] == keys] = -np.inf  # a query is no match of its own
            floor = np.sort(score, 1)[:, -k] if len(keys) >= k else np.full(len(q), -np.inf)
            row, group = np.nonzero(reach * (1 + 1e-9 * np.sign(reach)) + 1 >= floor[:, None])
            row, group = np.repeat(row, parts[group]), np.concatenate([np.arange(parts[g]) + (g << 32) for g in group] or [np.empty(0, int)])
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(row)), b.column(1).take(pa.array(row)),
                                              pa.array(own[group >> 32]), pa.array(group & 0xFFFFFFFF)], ["key", "v", "group", "part"])
    return run


def _search(k: int, width: int) -> callable:
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("key")
            keys, x = rows["key"].to_numpy(), _matrix(rows["v"].tolist(), width)
            for at in range(0, len(queries), 256):
                part = queries.iloc[at:at + 256]
                for q, score in zip(part["key"], _products(_matrix(part["v"].tolist(), width), x)):
                    near = np.flatnonzero(score >= np.partition(score, -k - 1)[-k - 1]) if len(score) > k + 1 else np.arange(len(score))
                    near = near[keys[near] != q]
                    near = near[np.argsort(-score[near], kind="stable")[:k]]
                    found += zip([q] * len(near), keys[near], score[near])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")
    return run


def top_k(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` marks.

    ``is_query`` is a condition on the column ``key``.  Returns ``query_id, rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller key and a row never matches itself.
    Components count as floor(scale * x).  Vectors that are null or hold null or
    non-finite components take no part; shorter ones count as filled up with
    zeros.  ``key`` is an integer without repeats; other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = stored(whole_vectors(rows, key, vector, scale), "vectors")
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    pivots = vectors.orderBy(F.xxhash64("key"), "key").limit(min(PIVOTS, max(k + 1, int(n**0.5) // 2))).toPandas()
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centre = _matrix(pivots["v"].tolist(), width)
    grouped = stored(vectors.mapInArrow(_nearest(centre), "key long, v array<long>, group long, radius double"), "voronoi")
    groups = grouped.groupBy("group").agg(F.max("radius").alias("radius"), F.ceil(F.count("*") / GROUP_ROWS).alias("parts")).toPandas()
    queries = vectors.withColumnRenamed("key", key).where(is_query).withColumnRenamed(key, "key")
    # Large groups are dealt out in parts, and so are many queries.
    lots = max(1, -(-queries.count() // GROUP_QUERIES))
    parts = spark.createDataFrame(groups[["group", "parts"]])
    sent = (queries.mapInArrow(_routes(pivots["key"].to_numpy(), centre, groups, k), "key long, v array<long>, group long, part long")
            .withColumn("lot", F.pmod(F.xxhash64("key"), F.lit(lots))))
    held = (grouped.join(F.broadcast(parts), "group").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
            .withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long")))).select("key", "v", "group", "part", "lot"))
    cell = ["group", "part", "lot"]
    found = sent.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInPandas(_search(k, width), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches of every hundredth vector among all others."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
