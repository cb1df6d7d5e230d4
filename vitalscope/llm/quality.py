"""Quality classifier: a generalised additive model with pairwise interactions.

Texts are described by a few shares and counts, each cut into bins.  Shallow
trees are boosted in turn over one feature at a time, then over the pairs that
explain most of what is left.  Their sum is one lookup table per feature and
per pair, so a text is scored by adding up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.llm.common import stored
from vitalscope.llm.words import hashed_runs, window_hashes

FEATURES = ("words", "word_bytes", "upper", "digit", "mark", "non_ascii", "lines_per_word", "distinct_words",
            "top_word", "repeated_triples", "marked_words")
#: Labelled rows that a model is fitted on at most; bins per feature, and per side of a pair; pairs.
SAMPLE_ROWS, BINS, PAIR_BINS, PAIRS = 20_000, 32, 8, 6
ROUNDS, RATE = 150, 0.2

_CLASS = np.zeros((4, 256), np.int64)
_CLASS[0, 65:91] = 1
_CLASS[1, 48:58] = 1
_CLASS[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_CLASS[3, 128:] = 1


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of FEATURES per text; zeros for null, empty and blank ones."""
    out = np.zeros((len(texts), len(FEATURES)))
    for first, words, bounds in hashed_runs(texts):
        triples = window_hashes(words, 3)
        for i in range(len(bounds) - 1):
            own, n = words[bounds[i]:bounds[i + 1]], int(bounds[i + 1] - bounds[i])
            if not n:
                continue
            raw = np.frombuffer(texts[first + i].encode("utf-8", "surrogatepass"), np.uint8)
            count = np.bincount(raw, minlength=256)
            upper, digit, mark, wide = _CLASS @ count / len(raw)
            _, times = np.unique(own, return_counts=True)
            three = triples[bounds[i]:bounds[i + 1] - 2]
            ends = np.flatnonzero((raw[:-1] > 32) & (raw[1:] <= 32))
            out[first + i] = (np.log1p(n), len(raw) / n, upper, digit, mark, wide, count[10] / n, len(times) / n, times.max() / n,
                              1 - len(np.unique(three)) / len(three) if len(three) else 0, _CLASS[2][raw[ends]].sum() / n)
    return out


@dataclass
class AdditiveModel:
    """Bin edges, the base score, and lookup tables per feature and per pair of features."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j], side="right")]
        side = [np.searchsorted(edges, x[:, j], side="right") for j, edges in enumerate(self.coarse)]
        for (i, j), table in self.pairs.items():
            total += table[side[i], side[j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _stumps(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value per bin of a tree of ``depth`` levels over one feature's gradient histogram."""
    if len(g) > 1 and depth:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate((_stumps(g[:cut], h[:cut], depth - 1), _stumps(g[cut:], h[cut:], depth - 1)))
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts a pair's histogram once along each side."""
    cg, ch = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    best, out = -1.0, np.zeros_like(g)
    for a in range(1, len(g)):
        for b in range(1, g.shape[1]):
            part = lambda c: np.array([[c[a, b], c[a, -1] - c[a, b]], [c[-1, b] - c[a, b], c[-1, -1] - c[a, -1] - c[-1, b] + c[a, b]]])
            pg, ph = part(cg), part(ch)
            if (gain := _gain(pg, ph).sum()) > best:
                best, out = gain, np.repeat(np.repeat(pg / (ph + 1.0), [a, len(g) - a], 0), [b, g.shape[1] - b], 1)
    return best - _gain(g.sum(), h.sum()), out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit on rows of features and labels 0 or 1; without rows of both labels the score is their share."""
    cut = lambda n: [np.unique(np.quantile(x[:, j], np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.empty(0) for j in range(x.shape[1])]
    edges, coarse = cut(BINS), cut(PAIR_BINS)
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), np.zeros((x.shape[1], BINS)), {})
    if len(np.unique(y)) < 2:
        return model
    bins = np.array([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)])
    side = np.array([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(coarse)])
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j in range(x.shape[1]):
            g, h = slopes()
            step = RATE * _stumps(np.bincount(bins[j], g, BINS), np.bincount(bins[j], h, BINS))
            model.tables[j] += step
            total += step[bins[j]]

    def histogram(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell = side[i] * PAIR_BINS + side[j]
        return cell, *(np.bincount(cell, w, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for w in slopes())

    gains = {p: _quarters(*histogram(*p)[1:])[0] for p in combinations(range(x.shape[1]), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 5):
        for pair, table in model.pairs.items():
            cell, g, h = histogram(*pair)
            step = RATE * _quarters(g, h)[1]
            table += step
            total += step.ravel()[cell]
    return model


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = text_features(b.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["key", "features"])


def _scorer(model: AdditiveModel) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(b), len(FEATURES))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(x))], ["key", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``key`` and ``score`` (0 to 1; higher: label 1 is likelier) of every row.

    The model learns from the texts of the rows of ``labels``, or from
    ``sample_rows`` of them, picked by a hash of the key, if there are more.
    Null labels are left out.  Null, empty and blank texts are scored by
    features that are all zero.  Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    features = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(_described, f"key {kind}, features array<double>"), "features")
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("key"), "key").limit(sample_rows).join(features, "key").orderBy("key", "label").toPandas()
    x = np.array(sample["features"].tolist()).reshape(len(sample), len(FEATURES))
    return features.mapInArrow(_scorer(fit(x, sample["label"].to_numpy())), f"key {kind}, score double").withColumnRenamed("key", key)


def held_out(key: str | Column = "doc_id") -> Column:
    """Is a row kept out of learning? A third of all keys are."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the held-out third."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
