"""Mixes sources to target weights by a low-discrepancy schedule of equal blocks.

Slot t of the schedule falls at the fractional part of t times the golden
ratio; the cumulative shares of the sources say which source serves it.  Any
stretch of slots then holds every source close to its share.  The r-th slot of
a source takes the source's r-th block of words, in a shuffled order of its
documents, and starts over when the blocks are used up.
"""

from __future__ import annotations

from decimal import Decimal, getcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalscope.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources by code point, repeated; a null source comes last.
WEIGHTS = (5, 2, 1)
#: A source is taken at most so many times over.
MOST_PASSES = 3
BLOCK_WORDS = 64
#: Parts in which a source's documents are shuffled, slots are ranked and shares are looked up.
BINS, SLOT_RUN, CELLS = 1024, 65_536, 4096


def _golden(slot: Column) -> Column:
    """Fractional part of slot times the golden ratio, in two steps to keep it exact for large slots."""
    getcontext().prec = 60
    step = (Decimal(5).sqrt() - 1) / 2
    high = F.floor(slot / (1 << 20))
    return F.pmod((slot % (1 << 20)) * float(step) + F.pmod(high * float(step * (1 << 20) % 1), F.lit(1.0)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """Words that each source gives to the mix, from ``source, size``.

    The sources share the sum of all sizes by weight.  One that would need more than
    ``passes`` times its size stops there, and the others share what it leaves.
    One row per source goes through one task here.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("ratio", "number")
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(order) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
            .withColumn("most", passes * F.col("source_size"))
            .withColumn("ratio", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(whole) - F.sum("most").over(full) + F.col("most")) / F.sum("weight").over(after))
            .withColumn("full", F.col("level") >= F.col("ratio"))
            .withColumn("share", F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(whole))
            .select("source", "number", "source_size", F.when(F.col("full"), F.col("most").cast("double"))
                    .otherwise(F.col("share") * F.col("weight")).alias("target")))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS, passes: int = MOST_PASSES) -> DataFrame:
    """The mix slot by slot: ``slot, number`` (of the source), ``pass, block``.

    A slot beyond the last allowed pass of its source stays empty and is left out.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    order = Window.orderBy("number")
    wanted = (targets.where("source_size > 0").withColumn("blocks", blocks)
              .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
              .withColumn("to", F.sum("slots").over(order)).withColumn("all", F.sum("slots").over(Window.partitionBy())))
    n = round(wanted.agg(F.max("all")).first()[0] or 0)
    # Shares are cut at the borders of equal cells, so that slots find theirs by an equality.
    shares = (wanted.withColumn("low", (F.col("to") - F.col("slots")) / F.col("all"))
              .withColumn("high", F.when(F.col("to") == F.col("all"), 2.0).otherwise(F.col("to") / F.col("all")))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS),
                                                       F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1).cast("long")))))
              .select("number", "blocks", "low", "high", "cell"))
    slots = (spark.range(n).select(F.col("id").alias("slot"), _golden(F.col("id")).alias("at"))
             .withColumn("cell", F.floor(F.col("at") * CELLS)).join(shares, "cell").where("at >= low and at < high")
             .select("slot", "number", "blocks", F.floor(F.col("slot") / SLOT_RUN).alias("run")))
    before = (slots.groupBy("number", "run").count()
              .select("number", "run", (F.sum("count").over(Window.partitionBy("number").orderBy("run")) - F.col("count")).alias("before")))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("number", "run").orderBy("slot")) - 1
    return (slots.join(before, ["number", "run"]).withColumn("rank", rank)
            .where(F.col("rank") < passes * F.col("blocks"))
            .select("slot", "number", F.floor(F.col("rank") / F.col("blocks")).alias("pass"), (F.col("rank") % F.col("blocks")).alias("block")))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """Words of every document that the mix takes.

    Returns ``key, size`` (words of the text; null: 0), ``source_size``,
    ``target`` (the source's words in the mix) and ``taken`` (this document's
    words in the mix, repeats counted).  A run over the same rows gives the same
    mix.  ``key`` has no repeats; other columns are ignored.
    """
    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                               F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, passes), "targets")
    hashed = F.xxhash64(F.lit(seed), "key")
    dealt = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
             .withColumn("place", hashed).withColumn("bin", F.pmod("place", F.lit(BINS))))
    offsets = (dealt.groupBy("number", "bin").agg(F.sum("size").alias("n"))
               .select("number", "bin", (F.sum("n").over(Window.partitionBy("number").orderBy("bin")) - F.col("n")).alias("offset")))
    start = F.col("offset") + F.sum("size").over(Window.partitionBy("number", "bin").orderBy("place", "key")) - F.col("size")
    pieces = (dealt.where("size > 0").join(offsets, ["number", "bin"]).withColumn("start", start)
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))))
              .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
                          - F.greatest(F.col("start"), F.col("block") * block_words)))
    uses = schedule(targets, block_words, passes).groupBy("number", "block").agg(F.count("*").alias("uses"))
    taken = (pieces.join(uses, ["number", "block"]).groupBy("key").agg(F.sum(F.col("words") * F.col("uses")).alias("taken")))
    return (dealt.join(taken, "key", "left")
            .select(F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over every document."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
