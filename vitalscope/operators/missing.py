"""Missing-data profiling and the greedy control-removal loop.

Missing rates are one aggregation pass over the feature table (per group,
with a rollup for the whole table), then a small unpivot.  The greedy
removal loop never iterates over rows: controls are compressed to their
null patterns (at most 2^p distinct bitmasks for p features), the loop runs
on the pattern counts, and the final selection removes, per pattern, the
rows with the smallest keys — the same rows a row-by-row loop with key
tie-breaks removes.  Ranks within a pattern are taken over subject ranges,
so a pattern holding most controls is still spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import KEY
from .joins import bounded_broadcast

CONTROL_THRESHOLD = 50.0
EXPERIMENTAL_THRESHOLD = 85.0
MIN_CONTROLS = 100
REMOVAL_BATCH = 100
# Keys that one job reads ahead where null patterns tie.
KEYS_AHEAD = 100_000
# Controls ranked by one window task when ordering rows within a null pattern.
ROWS_PER_RANK_TASK = 1_000_000


def group_of(label: str = "label") -> Column:
    """Missing-data group: cases are 'experimental', everything else (incl. weak labels) 'control'."""
    return F.when(F.col(label) == 1, F.lit("experimental")).otherwise(F.lit("control"))


def missing_rates(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """(scope, feature, missing_pct, rows) for scopes 'all', 'experimental', 'control'."""
    g = matrix.withColumn("group", group_of())
    agg = g.rollup("group").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(f).isNull().cast("long")).alias(f) for f in features])
    agg = agg.withColumn("scope", F.coalesce("group", F.lit("all"))).drop("group")
    long = agg.unpivot(["scope", "rows"], list(features), "feature", "nulls")
    return long.select("scope", "feature", (F.col("nulls") * 100.0 / F.col("rows")).alias("missing_pct"), "rows")


def missing_summary(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    rates = missing_rates(matrix, features)
    w = Window.partitionBy("scope").orderBy(F.desc("missing_pct"), F.asc("feature"))
    return rates.select("scope", "feature", "missing_pct", F.row_number().over(w).cast("int").alias("rank"))


def missing_summary_overall(summary: DataFrame) -> DataFrame:
    return summary.groupBy("scope").agg(F.avg("missing_pct").alias("mean_pct"), F.min("missing_pct").alias("min_pct"),
                                        F.max("missing_pct").alias("max_pct"))


def topk_missing(summary: DataFrame, k: int = 5) -> DataFrame:
    return summary.filter(F.col("scope").isin("experimental", "control") & (F.col("rank") <= k))


def missing_exceeding(matrix: DataFrame, features: Sequence[str], control_threshold: float = CONTROL_THRESHOLD,
                      experimental_threshold: float = EXPERIMENTAL_THRESHOLD) -> DataFrame:
    rates = missing_rates(matrix, features).filter(F.col("scope") != "all")
    thr = F.when(F.col("scope") == "control", F.lit(control_threshold)).otherwise(F.lit(experimental_threshold))
    return (rates.withColumn("threshold", thr).filter(F.col("missing_pct") > F.col("threshold"))
            .select(F.col("scope").alias("group"), "feature", "missing_pct", "threshold",
                    F.col("rows").alias("group_size")))


def _excess_row(controls: DataFrame, features: Sequence[str], threshold: float) -> DataFrame:
    """One row: for each feature, its excess control missing % over the threshold (null if not above)."""
    n = F.count(F.lit(1))
    return controls.agg(*[
        F.when(F.avg(F.col(f).isNull().cast("double")) * 100.0 > threshold,
               F.avg(F.col(f).isNull().cast("double")) * 100.0 - threshold).alias(f"_ex_{f}")
        for f in features], n.alias("_n"))


def removal_priority(matrix: DataFrame, features: Sequence[str], threshold: float = CONTROL_THRESHOLD) -> DataFrame:
    """Score of each control row: summed excess missingness of the features it lacks."""
    controls = matrix.filter(F.col("label") != 1)
    ex = _excess_row(controls, features, threshold)
    score = sum((F.when(F.col(f).isNull(), F.coalesce(F.col(f"_ex_{f}"), F.lit(0.0))).otherwise(0.0)
                 for f in features), F.lit(0.0))
    return controls.crossJoin(F.broadcast(ex)).select(*KEY, score.alias("score"))


def null_pattern(features: Sequence[str]) -> Column:
    """Null bitmask as a '0'/'1' string, feature 0 last (so ``int(s, 2)`` has bit i for feature i)."""
    if not features:
        return F.lit("")
    # One array of null flags and one transform compile far smaller than a
    # concat of one branch per feature (hundreds of engineered columns).
    flags = F.array(*[F.col(f).isNull() for f in reversed(list(features))])
    return F.concat_ws("", F.transform(flags, lambda b: F.when(b, F.lit("1")).otherwise(F.lit("0"))))


def _excess(missing: np.ndarray, total: float, threshold: float) -> np.ndarray:
    """How far each feature's share of missing rows is above the limit, in hundredths of a row: whole numbers, so that equal scores are equal."""
    return np.maximum(100.0 * missing - threshold * total, 0.0)


def removed_rows(null: np.ndarray, case: np.ndarray, key: np.ndarray, min_controls: int = MIN_CONTROLS,
                 batch: int = REMOVAL_BATCH, threshold: float = CONTROL_THRESHOLD) -> np.ndarray:
    """Marks the controls that ``greedy_removal`` takes out of a table held in memory; ``null`` has a row per admission."""
    controls = np.flatnonzero(~case)
    controls = controls[np.lexsort((key[controls, 1], key[controls, 0]))]
    lacks, left = null[controls].astype(float), np.ones(len(controls), bool)
    while left.sum() > min_controls:
        at = np.flatnonzero(left)
        excess = _excess(lacks[at].sum(0), len(at), threshold)
        if not excess.any():
            break
        left[at[np.argsort(-(lacks[at] @ excess), kind="stable")[:min(batch, len(at) - min_controls)]]] = False
    out = np.zeros(len(case), bool)
    out[controls[~left]] = True
    return out


def _plan_removals(lacks: np.ndarray, counts: np.ndarray, min_controls: int, batch: int, threshold: float,
                   first_keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Run the removal loop on pattern counts; return rows removed per pattern.

    ``lacks`` has a row per pattern.  Where several patterns tie for the last places of
    a batch, ``first_keys(tied, removed)`` gives (pattern, rank within it) of their next rows in key order.  It
    gives many at once, so that the following batches need no new job.
    """
    removed, ahead = np.zeros(len(counts), np.int64), np.empty((0, 2), np.int64)
    known: set[int] = set()
    missing, total = counts @ lacks, int(counts.sum())
    while total > min_controls and (excess := _excess(missing, total, threshold)).any():
        here = np.flatnonzero(counts > removed)
        score, left = lacks[here] @ excess, (counts - removed)[here]
        order = np.argsort(-score, kind="stable")
        budget = min(batch, total - min_controls)
        last = score[order][np.searchsorted(np.cumsum(left[order]), budget)]
        take = np.where(score > last, left, 0)
        tied, budget = here[score == last], budget - int(take.sum())
        if len(tied) == 1 or (counts - removed)[tied].sum() == budget:
            take[score == last] = np.minimum(left[score == last], budget)
        else:
            def next_rows() -> np.ndarray:
                return ahead[np.isin(ahead[:, 0], tied) & (ahead[:, 1] > removed[ahead[:, 0]])][:budget]

            rows = next_rows() if known.issuperset(tied.tolist()) else ahead[:0]
            if len(rows) < budget:
                ahead, known = first_keys(tied, removed), set(tied.tolist())
                rows = next_rows()
            take += np.bincount(rows[:, 0], minlength=len(counts))[here]
        removed[here] += take
        missing, total = missing - take @ lacks[here], total - int(take.sum())
    return removed


def _rank_in_pattern(narrow: DataFrame, n: int, rows_per_task: int) -> DataFrame:
    """Rank (1 = smallest key) of each control within its null pattern.

    One pattern may hold most controls, so a pattern is not one window task:
    controls are cut into subject ranges of about ``rows_per_task`` rows
    (approximate quantiles of ``subject_id``; ranges preserve key order), each
    (pattern, range) is ranked locally and offset by the pattern's rows in
    earlier ranges, read from the small per-(pattern, range) count table.
    """
    first = KEY[0]
    if n <= rows_per_task:
        bucket = F.lit(0)
    else:
        k = math.ceil(n / rows_per_task)
        cuts = sorted(set(narrow.approxQuantile(first, [i / k for i in range(1, k)], 1.0 / (4 * k))))
        arr = F.array(*[F.lit(float(c)) for c in cuts])
        bucket = F.size(F.filter(arr, lambda c: c < F.col(first).cast("double")))
    b = narrow.withColumn("_b", bucket)
    earlier = Window.partitionBy("_pat").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (b.groupBy("_pat", "_b").agg(F.count(F.lit(1)).alias("_c"))
               .select("_pat", "_b", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off")))
    local = Window.partitionBy("_pat", "_b").orderBy(*KEY)
    return (b.join(offsets, ["_pat", "_b"], "inner")
            .select(*KEY, "_pat", (F.col("_off") + F.row_number().over(local)).alias("_prank")))


def greedy_removal(matrix: DataFrame, features: Sequence[str], min_controls: int = MIN_CONTROLS,
                   batch: int = REMOVAL_BATCH, threshold: float = CONTROL_THRESHOLD,
                   rows_per_task: int = ROWS_PER_RANK_TASK, ahead: int = KEYS_AHEAD) -> DataFrame:
    """Remove the worst controls in batches until no feature exceeds ``threshold`` % missing in controls.

    Ties in the score remove smaller ``(subject_id, hadm_id)`` first.  Cases are untouched.
    Keys are unique.  The loop runs on the number of rows of each null pattern, eight bytes per
    pattern and feature on the driver.  Where patterns tie, it reads the next ``ahead`` keys, so a
    job serves many batches.  The result is one pass over ``matrix`` joined with per-pattern cut keys.
    """
    spark = matrix.sparkSession
    cols = matrix.columns
    narrow = matrix.filter(F.col("label") != 1).select(*KEY, null_pattern(features).alias("_pat")).cache()
    found = narrow.groupBy("_pat").count().orderBy("_pat").toArrow()
    text, counts = found["_pat"].to_pylist(), found["count"].to_numpy()
    if not features or counts.sum() <= min_controls:
        return matrix.select(*cols)  # a table of its own, so that releasing one doesn't release the other
    lacks = np.frombuffer("".join(text).encode(), np.uint8).reshape(len(text), -1) == ord("1")
    lacks = lacks[:, lacks.any(0)].astype(float)
    ranked = _rank_in_pattern(narrow, int(counts.sum()), rows_per_task).cache()
    place = {t: i for i, t in enumerate(text)}

    def first_keys(tied: np.ndarray, removed: np.ndarray) -> np.ndarray:
        done = spark.createDataFrame([(text[i], int(removed[i])) for i in tied.tolist()], "_pat string, _done long")
        rows = (ranked.join(bounded_broadcast(done), "_pat").filter(F.col("_prank") > F.col("_done"))
                .orderBy(*KEY).limit(max(ahead, batch)).select("_pat", "_prank").collect())
        return np.array([(place[r["_pat"]], r["_prank"]) for r in rows])

    removed = _plan_removals(lacks, counts, min_controls, batch, threshold, first_keys)
    # Per cut pattern: all rows go, or the rows up to the key of rank k.
    cut = spark.createDataFrame([(text[i], int(removed[i]), bool(removed[i] == counts[i])) for i in np.flatnonzero(removed).tolist()],
                                "_pat string, _prank long, _all boolean")
    last = cut.join(ranked, ["_pat", "_prank"]).select("_pat", "_all", *(F.col(k).alias(f"_{k}") for k in KEY))
    after_cut = F.struct(*KEY) > F.struct(*(F.col(f"_{k}") for k in KEY))
    keep = (F.col("label") == 1) | F.col("_all").isNull() | (~F.col("_all") & after_cut)
    return (matrix.withColumn("_pat", null_pattern(features))
            .join(bounded_broadcast(last), "_pat", "left").filter(keep).select(*cols))


def usable_features(after: DataFrame, features: Sequence[str], control_threshold: float = CONTROL_THRESHOLD,
                    experimental_threshold: float = EXPERIMENTAL_THRESHOLD) -> DataFrame:
    rates = missing_rates(after, features).filter(F.col("scope") != "all")
    wide = rates.groupBy("feature").pivot("scope", ["control", "experimental"]).agg(F.first("missing_pct"))
    def ok(c: str, t: float):
        return F.col(c).isNull() | (F.col(c) <= F.lit(t))

    names = F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")
    base = after.sparkSession.range(1).select(names)
    return (base.join(wide, "feature", "left")
            .select("feature", F.col("control").alias("control_pct"), F.col("experimental").alias("experimental_pct"))
            .withColumn("usable", ok("control_pct", control_threshold) & ok("experimental_pct", experimental_threshold)))


def preprocess_report(before: DataFrame, after: DataFrame, usable: DataFrame, features: Sequence[str]) -> DataFrame:
    init = before.groupBy(group_of().alias("group")).agg(F.count(F.lit(1)).alias("initial"))
    fin = after.groupBy(group_of().alias("group")).agg(F.count(F.lit(1)).alias("final"))
    rates = (missing_rates(after, features).filter(F.col("scope") != "all")
             .join(usable.filter("usable").select("feature"), "feature", "inner")
             .groupBy(F.col("scope").alias("group")).agg(F.avg("missing_pct").alias("mean_missing_pct")))
    out = init.join(fin, "group", "left").join(rates, "group", "left")
    final = F.coalesce(F.col("final"), F.lit(0)).cast("long")
    return out.select("group", F.col("initial").cast("long").alias("initial"), final.alias("final"),
                      (F.col("initial") - final).cast("long").alias("removed"), "mean_missing_pct")
