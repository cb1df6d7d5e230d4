"""Finds benchmark passages in training texts by Wu-Manber search over words.

The patterns are the windows of consecutive words of every benchmark text.  For
all patterns of one length, a shift table tells by the two words at the end of
the current place how far the next possible match is away, so most words of a
text are never looked at.  Where the shift is zero, a bucket of the patterns
that end in these two words is compared with the text.

The tables are sent to all tasks.  A benchmark of more than ``SHARD_BYTES`` is
cut into shards that search the texts one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.llm.common import stored

#: Words in a window.
WINDOW = 10
#: Bytes of benchmark text whose tables are sent to all tasks at once.
SHARD_BYTES = 16 << 20
#: Words are runs of digits, letters and non-ASCII characters; A-Z are folded, other bytes part words.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

Words = tuple[bytes, ...]


class Patterns:
    """Shift and bucket tables for patterns that all have ``length`` words."""

    def __init__(self, length: int, items: dict[Words, list[str]]) -> None:
        self.length, self.items = length, items
        self.block = min(2, length)
        self.longest = length - self.block + 1  # the shift where no pattern holds the block
        self.shift: dict[Words | bytes, int] = {}
        self.bucket: dict[Words | bytes, set[Words]] = {}
        for words in items:
            for end in range(self.block, length + 1):
                block = words[end - self.block:end] if self.block > 1 else words[0]
                self.shift[block] = min(self.shift.get(block, self.longest), length - end)
            self.bucket.setdefault(block, set()).add(words)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, Words]]:
        """Start and pattern of every occurrence in ``words``."""
        shift, longest, back, n = self.shift.get, self.longest, self.length - 1, len(words)
        at = back  # the place of the last word compared
        while at < n:
            block = (words[at - 1], words[at]) if back else words[at]
            step = shift(block, longest)
            if step:
                at += step
                continue
            here = tuple(words[at - back:at + 1])
            if here in self.bucket[block]:
                yield at - back, here
            at += 1


def patterns(texts: list[tuple[str, bytes]], window: int) -> list[Patterns]:
    """The tables of all windows of the ``(item, text)``; a text of fewer words is one window."""
    by_length: dict[int, dict[Words, list[str]]] = {}
    for item, text in texts:
        words = text.translate(_FOLDED).split()
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[i:i + length]), []).append(item)
    return [Patterns(length, items) for length, items in sorted(by_length.items())]


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The spans in order, those that touch or overlap made one."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _batch(keys: pa.Array, counts: pa.Array, spans: list[list[tuple[int, int]]], items: list[set[str]]) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays([keys, counts, pa.array(map(_joined, spans), kind), pa.array(map(sorted, items), pa.list_(pa.string()))],
                                      ["key", "n_words", "spans", "items"])


def _searcher(texts: list[tuple[str, bytes]], window: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = patterns(texts, window)
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column(1).to_pylist():
                words = (text or b"").translate(_FOLDED).split()
                found = [(start, start + t.length, t.items[p]) for t in tables for start, p in t.search(words)]
                counts.append(len(words))
                spans.append([(start, end) for start, end, _ in found])
                items.append({i for *_, own in found for i in own})
            yield _batch(batch.column(0), pa.array(counts, pa.int64()), spans, items)
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of what the shards of the benchmark have found."""
    for batch in batches:
        keys, counts, spans, items = batch.columns
        yield _batch(keys, counts, [[(s["start"], s["end"]) for part in row for s in part] for row in spans.to_pylist()],
                     [{i for part in row for i in part} for row in items.to_pylist()])


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Where every document repeats ``window`` consecutive words of a benchmark text, or all of a shorter one.

    Returns ``key``, ``n_words``, ``spans`` (start and end of the repeated
    words, end exclusive, apart from each other) and ``items`` (the benchmark items
    as strings, sorted).  Null and empty texts have no words, on both sides; benchmark
    rows without an id and columns besides the named ones are ignored.  ``key`` has no repeats.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    bench = (benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
             .where("item is not null and text is not null").distinct())
    shards = 1 + (bench.agg(F.sum(F.length("text"))).first()[0] or 0) // shard_bytes
    schema = f"key {kind}, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    found = None
    for i in range(shards):
        part = [(r.item, bytes(r.text)) for r in bench.where(F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == i).collect()]
        hits = docs.mapInArrow(_searcher(part, window), schema)
        if shards == 1:
            return hits.withColumnRenamed("key", key)
        hits = stored(hits, "passages")
        found = hits if found is None else found.union(hits)
    return (found.groupBy("key").agg(F.first("n_words").alias("n_words"), F.collect_list("spans").alias("spans"), F.collect_list("items").alias("items"))
            .mapInArrow(_merged, schema).withColumnRenamed("key", key))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark texts, and which."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
