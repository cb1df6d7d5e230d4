"""Numeric tables as blocks of rows, for fits that only need sums over all rows.

A fit calls ``total`` for sums and ``apply`` to change what a block holds.  It
runs unchanged on two kinds of tables:

* ``Held``: one block in memory.  A table of at most ``HELD_BYTES`` is sent to the tasks
  once, and each task does a whole fit: a fold, a trial or a run.
* ``Spread``: blocks in the cluster's shared folder.  Each ``total`` is a Spark job
  that brings back one vector, so memory doesn't depend on the number of rows.

``fit`` does all of a fit.  Of a large table often only few rows are left to learn from
after the removal of controls; if they fit into a task, one task reads them and fits.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from multiprocessing.pool import ThreadPool
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import KEY
from .missing import greedy_removal, removed_rows

#: Largest table, or part of one, that a task holds whole; rows in a block of a larger one.
HELD_BYTES, BLOCK_ROWS = 128 << 20, 50_000
#: Changes that are repeated on a stored block before it is stored anew.
KEPT_CHANGES = 64
#: Numbers in one row of a job's result; fits of large tables at once.
PIECE, PARALLEL_FITS = 1 << 16, 16

Block = dict[str, np.ndarray]


class Held:
    """One block in memory."""

    def __init__(self, block: Block) -> None:
        self.block = block

    def copy(self) -> Held:
        return Held(dict(self.block))

    def apply(self, change: Callable[[Block], None]) -> None:
        change(self.block)

    def total(self, part: Callable[[Block], np.ndarray]) -> np.ndarray:
        return part(self.block)

    def fit(self, work: Callable[[Held | Spread], Any]) -> Any:
        return work(self)


class Spread:
    """Blocks of a larger table, one pickled block a row of ``rows``; changes are kept and repeated until the blocks are stored anew."""

    def __init__(self, rows: DataFrame, held: bool = False) -> None:
        self.rows, self.held, self.changes = rows, held, []

    def copy(self) -> Spread:
        out = Spread(self.rows, self.held)
        out.changes = list(self.changes)
        return out

    def _blocks(self) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Block]]:
        changes = list(self.changes)

        def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                for raw in batch.column(0):
                    block = pickle.loads(raw.as_py())
                    for change in changes:
                        change(block)
                    yield block
        return blocks

    def apply(self, change: Callable[[Block], None]) -> None:
        self.changes.append(change)
        if len(self.changes) >= KEPT_CHANGES:
            blocks = self._blocks()
            self.rows = _stored(self.rows.mapInArrow(lambda batches: (_pickled(b) for b in blocks(batches)), "block binary"))
            self.changes = []

    def total(self, part: Callable[[Block], np.ndarray]) -> np.ndarray:
        blocks = self._blocks()

        def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for block in blocks(batches):
                own = np.asarray(part(block), float)
                total = own if total is None else total + own
            if total is not None:
                flat = total.ravel()
                pieces = [flat[i:i + PIECE] for i in range(0, len(flat), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.list_(pa.float64())),
                                                  pa.array([list(total.shape)] * len(pieces), pa.list_(pa.int32()))], ["piece", "v", "shape"])

        found = (self.rows.mapInArrow(sums, "piece int, v array<double>, shape array<int>").groupBy("piece", "shape")
                 .agg(Summarizer.sum(array_to_vector("v")).alias("v")).select("piece", "shape", vector_to_array("v").alias("v")).collect())
        found.sort(key=lambda r: r.piece)
        return np.concatenate([r.v for r in found]).reshape(found[0]["shape"])

    def fit(self, work: Callable[[Held | Spread], Any]) -> Any:
        """``work`` on these rows, in one task if they are few enough (``held``); what it changes in them is not kept."""
        if not self.held:
            return work(self.copy())
        blocks = self._blocks()

        def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = list(blocks(batches))
            block = {name: np.concatenate([b[name] for b in parts]) for name in parts[0]}
            order = np.lexsort(block["key"].T[::-1])
            yield _pickled(work(Held({name: values[order] for name, values in block.items()})))

        return pickle.loads(self.rows.coalesce(1).mapInArrow(whole, "block binary").collect()[0][0])


def _stored(rows: DataFrame) -> DataFrame:
    path = run_dir(rows.sparkSession, "row-blocks")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _pickled(block: Any) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, protocol=5)], pa.binary())], ["block"])


def _block(batches: Iterable[pa.RecordBatch]) -> Block:
    """Columns key (two), y, fold and x (a list) as arrays; missing values become NaN."""
    table = pa.Table.from_batches(batches).combine_chunks()
    x = pa.concat_arrays(table["x"].chunks).flatten().to_numpy(zero_copy_only=False).astype(float) if len(table) else np.empty(0)
    whole = lambda c: table[c].to_numpy()
    return {"key": np.stack([whole(k) for k in KEY], 1), "y": whole("y").astype(float), "fold": whole("fold"), "x": x.reshape(len(table), -1)}


class SmallTable:
    """Labelled rows in memory; gives copies of parts of them."""

    def __init__(self, block: Block) -> None:
        self.block = block

    def rows(self, keep: Callable[[np.ndarray], np.ndarray], removal: bool = False) -> Held:
        """Rows whose folds pass ``keep``; with ``removal`` without the controls that lack most."""
        part = {k: v[keep(self.block["fold"])] for k, v in self.block.items()}
        if removal:
            left = ~removed_rows(np.isnan(part["x"]), part["y"] == 1, part["key"])
            part = {k: v[left] for k, v in part.items()}
        return Held(part)


class LargeTable:
    """Labelled rows in Spark; parts of them become blocks."""

    def __init__(self, df: DataFrame, features: Sequence[str], held_bytes: int = HELD_BYTES) -> None:
        self.df, self.features, self.held_bytes = df, list(features), held_bytes
        self.folds = sorted(r.fold for r in df.select("fold").distinct().collect())
        self.stored: dict[tuple, Spread] = {}
        self.locks: dict[tuple, Lock] = {}

    def rows(self, keep: Callable[[np.ndarray], np.ndarray], removal: bool = False) -> Spread:
        wanted = tuple(f for f in self.folds if keep(np.array([f]))[0])
        # Fits that run side by side often want the same rows; the first one stores them.
        with self.locks.setdefault((wanted, removal), Lock()):
            if (wanted, removal) not in self.stored:
                self.stored[wanted, removal] = self._part(wanted, removal)
        return self.stored[wanted, removal].copy()

    def _part(self, wanted: Sequence[int], removal: bool) -> Spread:
        part = self.df.where(F.col("fold").isin(list(wanted)))
        if removal:
            part = greedy_removal(part.withColumn("label", F.col("y")), self.features).drop("label")
        cells = part.select(*KEY, "y", "fold", F.array(*(F.col(f).cast("double") for f in self.features)).alias("x"))

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(map(len, held)) >= BLOCK_ROWS:
                    yield _pickled(_block(held))
                    held = []
            if held:
                yield _pickled(_block(held))
        out = Spread(_stored(cells.mapInArrow(blocks, "block binary")))
        if not out.rows.isEmpty():
            out.held = out.total(lambda b: np.array([b["x"].nbytes]))[0] <= self.held_bytes
        return out


class Shared:
    """A table for several rounds of fits: it is sent to the tasks, or its parts are stored, only once.

    A table of at most ``held_bytes`` is sent to the tasks.  Of a larger one parts are
    stored, and those of at most ``held_bytes`` are fitted in one task.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], held_bytes: int = HELD_BYTES, part_bytes: int | None = None) -> None:
        self.spark, self.large = df.sparkSession, None
        if df.count() * (len(features) + 4) * 8 > held_bytes:
            self.large = LargeTable(df, features, held_bytes if part_bytes is None else part_bytes)
            return
        cells = df.select(*KEY, "y", "fold", F.array(*(F.col(f).cast("double") for f in features)).alias("x")).orderBy(*KEY).toArrow()
        self.block = self.spark.sparkContext.broadcast(_block(cells.to_batches()))

    def each(self, work: Callable[[SmallTable | LargeTable, Any], Any], items: Sequence[Any]) -> list[Any]:
        """``work(table, item)`` for every item, in order.

        With a table that was sent, each item is one task.  With a larger one the items run on
        the driver, side by side, and their sums and fits are Spark jobs.  Results are small:
        models, scores of a fold, or numbers.
        """
        if self.large:
            with ThreadPool(PARALLEL_FITS) as pool:
                return pool.map(inheritable_thread_target(self.spark)(lambda item: work(self.large, item)), items, chunksize=1)
        block = self.block
        return self.spark.sparkContext.parallelize(list(items), max(1, len(items))).map(lambda item: work(SmallTable(block.value), item)).collect()


def each(df: DataFrame, features: Sequence[str], work: Callable[[SmallTable | LargeTable, Any], Any], items: Sequence[Any],
         held_bytes: int = HELD_BYTES) -> list[Any]:
    """``work(table, item)`` for every item, in order; ``df`` has the key, y, fold and the features."""
    return Shared(df, features, held_bytes).each(work, items)
