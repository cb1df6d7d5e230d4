"""Order-free fingerprints of documents: sums of wide vectors hashed from their paragraphs.

A paragraph (a line) gives a vector of 128 counters: its own hash and the
hashes of its word pairs each add one to half of the counters.  A text's
fingerprint is the sum over its paragraphs, every counter pair modulo 2^62.  So

- texts with the same paragraphs in any order have equal fingerprints;
- a paragraph can be added or taken away by adding or subtracting its vector;
- two fingerprints show how much the texts have in common, since the angle
  between the vectors keeps the overlap of what went into them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Pairs of counters: 31 bits each, two in a long.
PAIRS = 64
_MASK = (1 << 31) + 1
#: Ranges of keys in which documents are lined up with their successors.
DOCS_PER_RANGE = 5_000


def paragraph_hashes(text: Column) -> Column:
    """Hashes that a text adds to its fingerprint: each paragraph's and each of its word pairs'."""
    def of(paragraph: Column) -> Column:
        words = F.split(paragraph, " ")
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
        return F.concat(F.array(F.xxhash64(F.lit("paragraph"), paragraph)), pairs)
    return F.flatten(F.transform(F.split(text, "\n"), of))


def _counters(h: Column) -> list[Column]:
    """Per pair of counters the sum of its bits over all hashes, from two 64-bit hashes of 32 pairs each."""
    other = F.xxhash64(F.lit(1), h)
    return [F.sum(F.shiftrightunsigned(x, i).bitwiseAND(F.lit(_MASK))).alias(f"c{32 * j + i}")
            for j, x in enumerate((h, other)) for i in range(PAIRS // 2)]


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, ``n`` (hashes summed) and ``sums`` (the counters) of every text; null texts count as empty.

    ``keys`` name a text without repeats.  Sums of two disjoint sets of paragraphs add up
    to the sums of all.
    """
    rows = docs.select(*keys, F.explode(paragraph_hashes(F.coalesce(F.col(text), F.lit("")))).alias("h"))
    sums = rows.groupBy(*keys).agg(F.count("*").alias("n"), *_counters(F.col("h")))
    return sums.select(*keys, "n", F.array(*(f"c{i}" for i in range(PAIRS))).alias("sums"))


def as_text(sums: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.hex(x)), "-"))


def likeness(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    """How much two fingerprints have in common, 0 to 1: the cosine of their signed counters."""
    def signed(sums: Column, n: Column) -> Column:
        low, high = F.lit((1 << 31) - 1), 31
        return F.concat(F.transform(sums, lambda x: (2 * x.bitwiseAND(low) - n).cast("double")),
                        F.transform(sums, lambda x: (2 * F.shiftright(x, high) - n).cast("double")))
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    x, y = signed(a, n_a), signed(b, n_b)
    cosine = dot(x, y) / F.greatest(F.sqrt(dot(x, x) * dot(y, y)), F.lit(1e-9))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row with the next row's text by ascending ``key`` (after the last: the first row's).

    Rows are lined up within ranges of the key; only the last row of a range
    looks for its successor in the following one.
    """
    n = max(1, docs.count() // DOCS_PER_RANGE)
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    cuts = sorted(set(cuts)) if n > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col(key))) if cuts else F.lit(0)
    order = Window.partitionBy("range").orderBy(key)
    lined = (docs.select(key, text).withColumn("range", part).withColumn("place", F.row_number().over(order))
             .withColumn("next_text", F.lead(text).over(order)).withColumn("last", F.lead(key).over(order).isNull()))
    first = lined.where("place = 1").select(F.pmod(F.col("range") - 1, F.lit(len(cuts) + 1)).alias("range"), F.lit(True).alias("last"), F.col(text).alias("first_text"))
    return (lined.join(first, ["range", "last"], "left")
            .select(key, text, F.when(F.col("last"), F.col("first_text")).otherwise(F.col("next_text")).alias("next_text")))


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has the last half of its code points replaced by as many
    from the start of the next document.  Returns ``key, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Null texts count as empty; ``key`` has no repeats; other columns are ignored.
    """
    whole = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = (with_next(whole, key, "text")
             .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))))
    kinds = F.array(*(F.struct(F.lit(i).alias("kind"), F.col(c).alias("text")) for i, c in enumerate(("text", "edited", "next_text"))))
    facts = pairs.select(key, F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.explode(kinds).alias("k"))
    sums = fingerprints(facts.select(key, "n_chars", "edited_sha256", "k.*"), [key, "n_chars", "edited_sha256", "kind"])
    one = sums.groupBy(key, "n_chars", "edited_sha256").agg(*(F.max(F.when(F.col("kind") == i, F.struct("n", "sums"))).alias(f"f{i}") for i in range(3)))
    near = lambda i: likeness(F.col("f0.sums"), F.col("f0.n"), F.col(f"f{i}.sums"), F.col(f"f{i}.n"))
    return one.select(key, "n_chars", "edited_sha256", as_text(F.col("f0.sums")).alias("fingerprint"),
                      as_text(F.col("f1.sums")).alias("edited_fingerprint"), near(1).alias("near_edited"), near(2).alias("near_next"))


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
