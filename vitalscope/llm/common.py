"""Steps that several corpus operators share: stored intermediate tables and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.session import run_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    The files cut the lineage: a lost executor costs a read, not the work that
    led to them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def _mark(links: DataFrame) -> tuple:
    """Number and order-free hash of the links, to see when they stop changing."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """Smallest member reachable from each linked member.

    ``links`` has columns ``a`` and ``b``.  Returns ``member, component`` for
    every member that has a link to another one; members without links are
    not returned.  Two alternating steps tie each member's neighbours to its smallest
    neighbour, which takes a number of rounds in the order of the logarithm of
    the longest chain.  A member's neighbours are never gathered in one row.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = _mark(pairs)
    while mark[0]:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .where("a != b").distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = (wide.join(least, "a")
                  .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                            F.struct("a", F.col("m").alias("b")))).alias("l"))
                  .select("l.*").where("a != b").distinct())
        pairs = stored(narrow, "links")
        before, mark = mark, _mark(pairs)
        if mark == before:
            break
    return pairs.select(F.col("a").alias("member"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
