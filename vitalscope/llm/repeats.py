"""Removes passages that occur elsewhere in the corpus, to the word.

A passage repeats if ``window`` consecutive words also start anywhere else.
Counting every window of a corpus would move several times its size, so two
sieves come first:

1. Documents with equal texts are compared once.
2. Every window names the least hash among its short word runs as its anchor.
   Equal windows have equal anchors, and neighbours mostly share theirs, so
   anchors are few.  Only windows whose anchor occurs twice are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.llm.common import stored
from vitalscope.llm.words import hashed_runs, window_hashes

WINDOW = 35
#: Words in the runs whose hashes serve as anchors.
RUN = 8


def anchors(words: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Per window the place of its anchor (the first least run hash) and per place the run's hash."""
    hashes = window_hashes(words, run)
    span, n = window - run + 1, len(words) - window + 1
    if n <= 0:
        return np.empty(0, np.int64), hashes
    # The least hash of each stretch, by stretches of doubling length; ties go to the first place.
    place, size = np.arange(len(hashes)), 1
    while size < span:
        step = min(size, span - size)
        left, right = place[:len(place) - step], place[step:]
        place = np.where(hashes[right] < hashes[left], right, left)
        size += step
    return place, hashes


def _anchor_rows(window: int, run: int) -> callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, words, bounds in hashed_runs(batch.column(1).to_pylist()):
                found = []
                for i in range(len(bounds) - 1):
                    place, hashes = anchors(words[bounds[i]:bounds[i + 1]], window, run)
                    if len(place):
                        value, times = np.unique(hashes[np.unique(place)], return_counts=True)
                        found.append((value, times, np.full(len(value), keys[first + i])))
                if found:
                    value, times, key = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(times), pa.array(key)], ["anchor", "times", "key"])
    return rows


def _window_rows(window: int, run: int) -> callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, wanted = batch.column(0).to_numpy(), batch.column(2)
            for first, words, bounds in hashed_runs(batch.column(1).to_pylist()):
                found = []
                for i in range(len(bounds) - 1):
                    own = words[bounds[i]:bounds[i + 1]]
                    place, hashes = anchors(own, window, run)
                    known = wanted[first + i].values.to_numpy(zero_copy_only=False)
                    start = np.flatnonzero(np.isin(hashes[place].view(np.int64), known))
                    found.append((window_hashes(own, window)[start], np.full(len(start), keys[first + i]), start))
                value, key, start = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(key), pa.array(start.astype(np.int32))], ["window", "key", "start"])
    return rows


def _cleaned(window: int) -> callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, copied, starts = batch.columns
            counts, removed, kept = [], [], []
            for text, all_of_it, at in zip(texts, copied.to_pylist(), starts):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()  # on the six ASCII gaps
                n = len(words)
                gone = np.zeros(n + 1, np.int64)
                if n >= window and all_of_it:
                    gone[0] = 1
                elif at.is_valid:
                    at = at.values.to_numpy(zero_copy_only=False)
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                gone = np.cumsum(gone[:n]) > 0
                counts.append(n)
                removed.append(int(gone.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays([keys, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                             ["key", "n_words", "n_removed", "kept"])
    return rows


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, run: int = RUN) -> DataFrame:
    """Remove every word covered by a repeated window of ``window`` words.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept`` (UTF-8: the words
    left, joined by single spaces) for every row.  Windows are judged on the
    texts as given, so all occurrences of a passage go.  Null texts have no
    words.  ``key`` is an integer without repeats or nulls; other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    copies = stored(docs.select("key", F.sha2(F.coalesce("text", F.lit("")), 256).alias("hash")).groupBy("hash")
                    .agg(F.min("key").alias("first"), F.count("*").alias("n")), "texts")
    firsts = copies.select(F.col("first").alias("key"))
    found = stored(docs.join(firsts, "key").select("key", "text").mapInArrow(_anchor_rows(window, run), "anchor long, times long, key long"), "anchors")
    twice = found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    suspects = found.join(twice, "anchor", "left_semi").groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    windows = docs.join(suspects, "key").select("key", "text", "anchors").mapInArrow(_window_rows(window, run), "window long, key long, start int")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    starts = windows.join(again, "window", "left_semi").groupBy("key").agg(F.collect_list("start").alias("starts"))
    copied = (docs.select("key", F.sha2(F.coalesce("text", F.lit("")), 256).alias("hash"))
              .join(copies.where("n > 1").select("hash"), "hash").select("key", F.lit(True).alias("copied")))
    return (docs.join(copied, "key", "left").join(starts, "key", "left").select("key", "text", "copied", "starts")
            .mapInArrow(_cleaned(window), "key long, n_words long, n_removed long, kept binary").withColumnRenamed("key", key))


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated passages, as a checksum of what is kept."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
