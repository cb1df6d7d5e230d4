"""Join helpers that keep the physical plan honest at scale.

``bounded_broadcast`` marks a side for broadcast only after checking that it
holds at most ``max_rows`` rows; beyond that the join stays a shuffle join
(sort-merge, with AQE splitting skewed partitions).  ``band_join`` is the
equi-key + time-band join used for lookback windows: the key equality lets
Spark hash or sort-merge on the key and evaluate the band as a residual, so it
never degenerates into a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row limit under which a join side is broadcast (a few tens of MB of keys).
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows of the side, which is cheap
    for the small dimension-like frames it is meant for.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def semi_join(big: DataFrame, keys: DataFrame, on: Sequence[str],
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``on`` columns match a row of ``keys``."""
    k = keys.select(*on).distinct()
    return big.join(bounded_broadcast(k, max_broadcast_rows), list(on), "left_semi")


def band_join(events: DataFrame, anchors: DataFrame, on: Sequence[str], time_col: str,
              anchor_col: str, lower: Column, upper: Column,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner join of ``events`` to ``anchors`` on ``on`` with ``lower <= time <= upper``.

    ``lower``/``upper`` are expressions over the anchor columns.  The key
    equality is the join key; the band is a residual predicate of the same
    join, so the plan is a hash or sort-merge join, never a cartesian product.
    """
    a = bounded_broadcast(anchors, max_broadcast_rows).alias("_a")
    e = events.alias("_e")
    cond = [F.col(f"_e.{k}") == F.col(f"_a.{k}") for k in on]
    t = F.col(f"_e.{time_col}")
    cond.append(t.between(lower, upper))
    other = [c for c in anchors.columns if c not in on]
    return e.join(a, cond, "inner").select(
        *[F.col(f"_e.{c}") for c in events.columns],
        *[F.col(f"_a.{c}") for c in other],
    )


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in minutes as a double; exact for microsecond timestamps."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(60_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(3_600_000_000.0)
