"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification.

1. Every text becomes its set of word shingles; equal sets are handled once.
2. Bands of MinHash values name buckets.  With the defaults a pair at the
   threshold meets in some band with probability ``1 - (1 - 0.85^3)^16``,
   which is above 0.9999998.
3. Inside a bucket signatures are compared batch by batch.  A pair is dropped as
   soon as the posterior probability that its similarity reaches the threshold
   falls under ``miss``; survivors are verified on their full shingle sets.
4. Only links that join two groups of a bucket leave it, so a large group of
   copies gives as many links as members, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.llm.common import connected, stored
from vitalscope.llm.words import hashed_runs, mix, window_hashes

SHINGLE = 5
BANDS, ROWS = 16, 3
#: Signature values compared at a time, and in all.
BATCH, SIGNATURE = 32, 128
#: Shingles that one comparison task holds of each of its two blocks.
BLOCK_SHINGLES = 1_000_000

_SEEDS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; the whole text is one shingle if it is shorter."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(shingles: np.ndarray, n: int = SIGNATURE) -> np.ndarray:
    """``n`` MinHash values of a shingle set."""
    low = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[at:at + 4096, None] * _SEEDS[:n]).min(0), out=low)
    return low


def least_matches(percent: int, miss: float) -> list[tuple[int, int]]:
    """For each batch end n, the fewest matches at which a pair stays a candidate.

    With a uniform prior the posterior probability of a similarity of at least
    t after m matches among n is P(Binomial(n + 1, t) <= m).
    """
    t, out = percent / 100, []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def _sets(percent: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            rows = []
            for _, words, bounds in hashed_runs(texts, lower=True):
                for i in range(len(bounds) - 1):
                    s = shingle_set(words[bounds[i]:bounds[i + 1]])
                    bands = signature(s, BANDS * ROWS).reshape(BANDS, ROWS) if len(s) else np.empty((0, ROWS), np.uint64)
                    keys = mix(mix(mix(bands[:, 0]) + bands[:, 1]) + bands[:, 2] + np.arange(len(bands), dtype=np.uint64))
                    rows.append((len(s), *(int(x) for x in (mix(s).sum(dtype=np.uint64), (s * s ^ s).sum(dtype=np.uint64))),
                                 keys.view(np.int64)))
            n, one, two, keys = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


class _Block:
    """Members of one bucket block: ids, shingle sets and signatures."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = ids
        self.sets = [shingle_set(words[b[i]:b[i + 1]]) for _, words, b in hashed_runs(texts, lower=True)
                     for i in range(len(b) - 1)]
        self.n = np.array([len(s) for s in self.sets])
        self.signatures = np.array([signature(s) for s in self.sets])


def _links(left: _Block, right: _Block | None, percent: int, least: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links within ``left``, or between ``left`` and ``right``, that join groups not yet joined."""
    other, out = right or left, []
    label = np.arange(len(left.ids) + (len(right.ids) if right else 0))
    shift = len(left.ids) if right else 0
    flat = np.concatenate(other.sets)
    _, codes = np.unique(flat, return_inverse=True)
    known = np.unique(flat)
    at = np.concatenate(([0], np.cumsum(other.n)))
    for i, s in enumerate(left.sets):
        n, mine = other.n, len(s)
        live = np.flatnonzero((label[shift:shift + len(n)] != label[i])
                              & (100 * np.minimum(n, mine) >= percent * np.maximum(n, mine)))
        if not right:
            live = live[live > i]
        matches, start = np.zeros(len(live), int), 0
        for end, fewest in least:
            matches += (other.signatures[live, start:end] == left.signatures[i, start:end]).sum(1)
            keep = matches >= fewest
            live, matches, start = live[keep], matches[keep], end
        if not len(live):
            continue
        place = np.searchsorted(known, s)
        place[place == len(known)] = 0
        mark = np.zeros(len(known), np.int64)
        mark[place[known[place] == s]] = 1
        for j in live:
            shared = int(mark[codes[at[j]:at[j + 1]]].sum())
            if label[j + shift] != label[i] and 100 * shared >= percent * (mine + int(n[j]) - shared):
                label[label == label[j + shift]] = label[i]
                out.append((left.ids[i], other.ids[j]))
    return out


def _compare(percent: int, miss: float) -> callable:
    least = least_matches(percent, miss)

    def close(sides: dict[int, tuple[list[int], list[str]]]) -> pd.DataFrame:
        blocks = [_Block(*sides[k]) for k in sorted(sides)]
        links = _links(blocks[0], blocks[1] if len(blocks) > 1 else None, percent, least)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        now, sides = None, {}
        for batch in batches:
            for bucket, p, q, side, i, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, p, q) != now:
                    if sides:
                        yield close(sides)
                    now, sides = (bucket, p, q), {}
                ids, texts = sides.setdefault(side, ([], []))
                ids.append(i)
                texts.append(text)
        if sides:
            yield close(sides)

    def arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pdf in run(batches):
            if len(pdf):
                yield pa.RecordBatch.from_pandas(pdf, preserve_index=False)
    return arrow


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85,
                    miss: float = 1e-6) -> DataFrame:
    """Groups of documents whose shingle sets overlap by at least ``percent`` percent.

    Returns one row per input row: ``key``, ``n_shingles``, ``component_id``
    (the smallest key reachable over links, itself included) and ``kept`` (is
    it the group's smallest key?).  ``key`` is an integer without repeats.
    Null, empty and blank texts have no shingles and no links.  Other columns
    are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(docs.mapInArrow(_sets(percent), "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
                  "shingle-sets")
    same = ["n_shingles", "set_a", "set_b"]
    first = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    firsts = stored(sets.join(first, same).where("id = first").select("id", "n_shingles", F.explode("bands").alias("bucket")),
                    "bands")
    # Buckets with the same members are compared once.
    buckets = (firsts.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"),
                                            F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"))
               .where("n > 1").groupBy("n", "size", "x", "y").agg(F.min("bucket").alias("bucket")))
    # A large bucket is dealt out in blocks, and each pair of blocks is a piece of work of its own.
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")
    members = (firsts.select("bucket", "id").join(buckets.select("bucket", blocks.alias("blocks")), "bucket")
               .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .select("id", "bucket", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), F.col("own").alias("side")))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (members.join(docs, "id").select("bucket", "p", "q", "side", "id", "text")
             .repartition(n, "bucket", "p", "q").sortWithinPartitions("bucket", "p", "q")
             .mapInArrow(_compare(percent, miss), "a long, b long"))
    groups = connected(links)
    joined = first.join(groups, F.col("first") == F.col("member"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    return (sets.join(joined, same, "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
