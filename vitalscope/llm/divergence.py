"""Audits how the wording of each source departs from its language, term by term.

Counting terms per source would shuffle every string many times.  Instead the
terms are counted text by text and stored once; from there only fixed-width
digests travel.  Strings come back at two points:

* Of every digest that is frequent enough, the least and the greatest string are
  compared; other strings are never shuffled.  If they differ, several terms share the digest, and just
  those are counted again by their strings.
* Terms that the report names get their text back, by a join on the digest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalscope.llm.common import stored
from vitalscope.operators.joins import bounded_broadcast

#: Documents of a language that hold a term at least; terms that the report names per source.
MIN_DOCS, TOP = 10, 10
#: Probabilities are whole numbers of this fraction.
UNIT = 1_000_000_000
#: Terms are runs of letters and non-ASCII characters; A-Z are folded, other bytes part terms.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: A task passes its counts on when it holds so many terms, or has read so many bytes since.
HELD_TERMS, HELD_BYTES = 800_000, 1 << 28
#: Cells of the matrix of terms and sources that are compared at once.
CELLS = 1 << 20


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, for a part of the texts."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in groups.items():
            n = len(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang], pa.string()).take(pa.array(np.zeros(n, int))), pa.array([source], pa.string()).take(pa.array(np.zeros(n, int))),
                 pa.array(list(times), pa.binary()).cast(pa.string()), pa.array(list(times.values()), pa.int64()), pa.array([docs[t] for t in times], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        groups.clear()

    read = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = text.translate(_FOLDED).split()
            times, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            times.update(terms)
            docs.update(set(terms))
            read += len(text)
            if read > HELD_BYTES:
                yield from rows()
                read = 0
        if sum(len(times) for times, _ in groups.values()) > HELD_TERMS:
            yield from rows()
            read = 0
    yield from rows()


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language the divergence summed over the terms of this partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang, entries, base = batch.columns
        langs = np.array(lang.to_pylist(), object)
        for name in set(langs):
            rows = np.flatnonzero(langs == name)
            absent = base[int(rows[0])].values.to_numpy()
            total = sums.setdefault(name, np.zeros((len(absent), len(absent)), np.int64))
            step = max(1, CELLS // len(absent))
            for part in np.split(rows, range(step, len(rows), step)):
                own = entries.take(pa.array(part))
                flat = own.flatten()
                p = np.tile(absent, (len(part), 1))
                p[np.repeat(np.arange(len(part)), own.value_lengths().to_numpy()), flat.field("at").to_numpy()] = flat.field("p").to_numpy()
                for i in range(len(absent) - 1):
                    q = p[:, i + 1:]
                    total[i, i + 1:] += ((p[:, i:i + 1] - q)**2 // (p[:, i:i + 1] + q)).sum(0)
    for name, total in sums.items():
        i, j = np.triu_indices(len(total), 1)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(i), pa.string()), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                         ["lang", "i", "j", "value"])


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (n + 2) / (total + 2 * terms)), exactly."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * cast({n} + 2 as decimal(20, 0))) div cast({total} + 2 * {terms} as decimal(20, 0))")


def kept_terms(docs: DataFrame, min_docs: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Counts by language and source of the terms in at least ``min_docs`` documents of the language, and the digests' texts.

    A term is named by its digest of ``bits`` bits and, if other terms have the same digest, by its ``text`` (else empty).
    """
    parts = stored(docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
                   .withColumn("digest", F.shiftright(F.xxhash64("term"), 64 - bits)), "terms")
    sums = [F.sum("n").alias("n"), F.sum("docs").alias("docs")]
    by_digest = stored(parts.groupBy("lang", "source", "digest").agg(*sums), "term-digests")
    frequent = stored(by_digest.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "digest"), "frequent-terms")
    names = stored(parts.select("digest", "term").join(bounded_broadcast(frequent.select("digest").distinct()), "digest", "left_semi")
                   .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-names")
    shared = bounded_broadcast(names.where("term != last").select("digest"))
    apart = parts.join(shared, "digest", "left_semi").groupBy("lang", "source", "digest", F.col("term").alias("text")).agg(*sums)
    counts = (by_digest.join(bounded_broadcast(frequent), ["lang", "digest"], "left_semi").join(shared, "digest", "left_anti")
              .select("lang", "source", "digest", F.lit("").alias("text"), "n", "docs").unionByName(apart))
    kept = counts.groupBy("lang", "digest", "text").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")
    return stored(counts.drop("docs").join(kept, ["lang", "digest", "text"]), "kept-terms"), names.select("digest", "term")


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = MIN_DOCS,
                      top: int = TOP, bits: int = 64) -> DataFrame:
    """How far each source's wording is from the other sources and from its language.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` ranks all other
    sources of the language by the triangular discrimination of smoothed term
    shares, summed over the terms in at least ``min_docs`` documents of the language.
    Part ``term`` names the ``top`` terms that the source uses more than its language.
    Null texts, languages and sources count as empty; a source without terms takes part in all pairs.
    Repeated rows count each; other columns are ignored.  ``bits`` narrows the digests.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    words, names = kept_terms(docs, min_docs, bits)
    totals = words.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = (words.groupBy("lang", "digest", "text").agg(F.first("lang_n").alias("lang_n")).groupBy("lang")
             .agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms")))
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .fillna(0, ["total", "lang_total", "terms"])
                    .withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "term-groups")
    shares = (words.join(bounded_broadcast(groups), ["lang", "source"])
              .select("lang", "source", "at", "digest", "text", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q")))

    absent = (groups.where("terms > 0").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", _share("0", "total", "terms").alias("p")))).alias("base"))
              .select("lang", F.col("base.p").alias("base")))
    found = (shares.groupBy("lang", "digest", "text").agg(F.collect_list(F.struct("at", "p")).alias("entries")).join(bounded_broadcast(absent), "lang")
             .select("lang", "entries", "base").mapInArrow(_pair_sums, "lang string, i int, j int, value long").groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    sums = found.union(found.select("lang", "j", "i", "value"))
    one, other = groups.select("lang", "source", F.col("at").alias("i")), groups.select("lang", F.col("source").alias("item"), F.col("at").alias("j"))
    pairs = (one.join(other, "lang").where("i != j").join(sums, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    terms = (shares.where("p > q").withColumn("value", F.expr("((p - q) * (p - q)) div (p + q)")).withColumn("place", F.rank().over(own)).where(F.col("place") <= top)
             .join(names, "digest").select("lang", "source", F.lit("term").alias("part"), F.coalesce(F.nullif("text", F.lit("")), "term").alias("item"), "value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.union(terms).withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Every source against the other sources of its language, and its most telling terms."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
