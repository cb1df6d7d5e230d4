"""Operators without a SQL statement, checked against brute-force versions.

Inputs are small frames built here, with ties, constant series, nulls and
groups of very different sizes among them.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalscope.functions import pvalues as P
from vitalscope.functions import series as S
from vitalscope.operators import missing as M
from vitalscope.operators.folds import group_kfold
from vitalscope.operators.impute import mice


# --- p-values -----------------------------------------------------------------
def test_student_t_tail_matches_known_values():
    # Two-sided tails of Student t: t=2.228 at 10 df and t=1.96 at large df are the 5 % points.
    assert P.student_t_two_sided(2.228138852, 10) == pytest.approx(0.05, abs=1e-6)
    assert P.student_t_two_sided(0.0, 7) == pytest.approx(1.0)
    assert P.normal_two_sided(1.959963985) == pytest.approx(0.05, abs=1e-8)


def test_kendall_exact_p_equals_enumeration():
    n = 6
    counts: dict[int, int] = {}
    for perm in itertools.permutations(range(n)):
        inv = sum(1 for i in range(n) for j in range(i + 1, n) if perm[i] > perm[j])
        counts[inv] = counts.get(inv, 0) + 1
    total = math.factorial(n)
    max_inv = n * (n - 1) // 2
    for d in range(max_inv + 1):
        # Two-sided: permutations at least as far from the centre as d.
        dist = abs(max_inv - 2 * d)
        brute = sum(c for k, c in counts.items() if abs(max_inv - 2 * k) >= dist) / total
        assert P.kendall_exact_p(n, d) == pytest.approx(min(brute, 1.0), abs=1e-12)


def test_shapiro_wilk_separates_normal_from_skewed():
    rng = np.random.default_rng(7)
    assert P.shapiro_wilk_p(rng.normal(size=40)) > 0.05
    assert P.shapiro_wilk_p(rng.exponential(size=40) ** 3) < 0.01
    assert P.shapiro_wilk_p([5.0, 5.0, 5.0, 5.0]) == 1.0


# --- per-series statistics ----------------------------------------------------
def _entropy(values, m=2, r=0.2):
    """Regularity score by its definition: template rows i for which every row j
    matches in at least one of the m (or m+1) positions within r standard deviations."""
    x = np.asarray(values, float)
    n = len(x)
    if x.std() == 0:
        return 0.0
    z = (x - x.mean()) / x.std()

    def phi(mm):
        k = n - mm + 1
        t = np.array([z[i:i + mm] for i in range(k)])
        hit = 0
        for i in range(k):
            if all(any(abs(t[i, q] - t[j, q]) <= r for q in range(mm)) for j in range(k)):
                hit += 1
        return hit / k ** 2

    a, b = phi(m + 1), phi(m)
    return 0.0 if a == 0 or b == 0 else -math.log(a / b)


def _moments(values):
    x = np.asarray(values, float)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    if m2 == 0:
        return None, None
    return m3 / m2 ** 1.5, m4 / m2 ** 2 - 3.0


SERIES = {
    "moments": [1, 2, 2.5, 4, 9, 3],
    "constant": [5.0] * 12,
    "rising": list(range(1, 13)),
    "noisy": [80, 82, 79, 95, 101, 99, 88, 87, 87, 90, 120, 60, 85],
    "nine": [3, 1, 4, 1, 5, 9, 2, 6, 5],
    "short": [1.0, 2.0],
}


@pytest.fixture(scope="module")
def series_stats(spark):
    rows = [(name, float(len(v) - i), float(x)) for name, v in SERIES.items() for i, x in enumerate(v)]
    long = spark.createDataFrame(rows, "name string, minutes_before_ref double, x double")
    agg = S.series_aggregate(long, ["name"])
    out = S.series_statistics(agg, ["name"]).collect()
    return {r["name"]: r for r in out}


def test_short_series_has_no_row(series_stats):
    assert "short" not in series_stats


def test_moments_match_definition(series_stats):
    for name, values in SERIES.items():
        if name == "short":
            continue
        skew, kurt = _moments(values)
        got = series_stats[name]
        if skew is None:
            assert got["skew"] is None and got["kurt"] is None
        else:
            assert got["skew"] == pytest.approx(skew, abs=1e-9)
            assert got["kurt"] == pytest.approx(kurt, abs=1e-9)
        diffs = np.diff(np.asarray(values, float))
        assert got["rmssd"] == pytest.approx(math.sqrt((diffs ** 2).mean()), abs=1e-9)
        med = np.median(values)
        assert got["mad"] == pytest.approx(np.median(np.abs(np.asarray(values) - med)), abs=1e-9)


def test_entropy_matches_definition(series_stats):
    for name, values in SERIES.items():
        if name == "short":
            continue
        want = _entropy(values) if len(values) >= 10 else 0.0
        assert series_stats[name]["sampen"] == pytest.approx(want, abs=1e-9), name


def test_trend_statistics(series_stats):
    assert series_stats["rising"]["trend_tau"] == pytest.approx(1.0)
    assert series_stats["rising"]["trend_p"] < 1e-6
    assert series_stats["constant"]["trend_tau"] == pytest.approx(0.0)
    assert series_stats["constant"]["trend_p"] == pytest.approx(1.0)
    for name in ("noisy", "nine"):
        x = np.asarray(SERIES[name], float)
        n = len(x)
        conc = disc = ties = 0
        for i in range(n):
            for j in range(i + 1, n):
                s = np.sign(x[j] - x[i])
                conc += s > 0
                disc += s < 0
                ties += s == 0
        tau_b = (conc - disc) / math.sqrt((conc + disc + ties) * (conc + disc))
        assert series_stats[name]["trend_tau"] == pytest.approx(tau_b, abs=1e-9)


# --- grouped folds ------------------------------------------------------------
def test_group_kfold_keeps_groups_whole_and_balances(spark):
    # One patient holds a third of the rows; the rest are small.
    rows = [(1, i) for i in range(60)] + [(g, g * 1000 + i) for g in range(2, 42) for i in range(1 + g % 4)]
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long")
    out = group_kfold(df, "subject_id", 5).collect()
    assert len(out) == len(rows)
    folds_of: dict[int, set] = {}
    for r in out:
        folds_of.setdefault(r["subject_id"], set()).add(r["fold"])
    assert all(len(f) == 1 for f in folds_of.values())
    assert {r["fold"] for r in out} == set(range(5))


# --- greedy control removal ---------------------------------------------------
def _greedy_bruteforce(rows, feats, min_controls, batch, threshold):
    """Row-by-row version: remove the highest-scoring controls (smallest key on ties)."""
    controls = [r for r in rows if r["label"] != 1]
    while len(controls) > min_controls:
        n = len(controls)
        excess = {}
        for f in feats:
            pct = 100.0 * sum(r[f] is None for r in controls) / n
            if pct > threshold:
                excess[f] = pct - threshold
        if not excess:
            break
        budget = min(batch, n - min_controls)
        score = lambda r: sum(e for f, e in excess.items() if r[f] is None)
        order = sorted(controls, key=lambda r: (-score(r), r["subject_id"], r["hadm_id"]))
        drop = {(r["subject_id"], r["hadm_id"]) for r in order[:budget]}
        controls = [r for r in controls if (r["subject_id"], r["hadm_id"]) not in drop]
    return {(r["subject_id"], r["hadm_id"]) for r in rows if r["label"] == 1} | \
        {(r["subject_id"], r["hadm_id"]) for r in controls}


def test_greedy_removal_matches_row_loop_beyond_64_features(spark):
    rng = np.random.default_rng(3)
    feats = [f"f{i}" for i in range(70)]
    rows = []
    for k in range(120):
        label = 1 if k % 6 == 0 else 0
        p_null = 0.3 if k % 3 else 0.8
        vals = [None if rng.random() < p_null else float(rng.normal()) for _ in feats]
        rows.append({"subject_id": k // 2, "hadm_id": k, "label": label, **dict(zip(feats, vals))})
    schema = "subject_id long, hadm_id long, label int, " + ", ".join(f"{f} double" for f in feats)
    df = spark.createDataFrame([tuple(r[c] for c in ["subject_id", "hadm_id", "label", *feats]) for r in rows],
                               schema)
    got = {(r["subject_id"], r["hadm_id"]) for r in M.greedy_removal(df, feats, 40, 7, 50.0).collect()}
    assert got == _greedy_bruteforce(rows, feats, 40, 7, 50.0)



@pytest.mark.parametrize("rows_per_task", [1_000_000, 6])
def test_greedy_removal_splits_a_hot_pattern_by_key_ranges(spark, rows_per_task):
    # Made-up rows: three features, so null patterns repeat and one pattern holds
    # most controls; weak labels count as controls; subjects hold several rows.
    rng = np.random.default_rng(11)
    feats = ["a", "b", "c"]
    rows = []
    for k in range(150):
        label = 1 if k % 10 == 0 else (-1 if k % 10 == 1 else 0)
        hot = k % 4 != 0
        vals = [None, None, 1.0] if hot else [None if rng.random() < 0.5 else 2.0 for _ in feats]
        rows.append({"subject_id": (k * 7) % 50, "hadm_id": k, "label": label, **dict(zip(feats, vals))})
    df = spark.createDataFrame([tuple(r[c] for c in ["subject_id", "hadm_id", "label", *feats]) for r in rows],
                               "subject_id long, hadm_id long, label int, a double, b double, c double")
    out = M.greedy_removal(df, feats, 30, 11, 50.0, rows_per_task=rows_per_task)
    got = {(r["subject_id"], r["hadm_id"]) for r in out.collect()}
    want = _greedy_bruteforce(rows, feats, 30, 11, 50.0)
    assert got == want
    assert out.count() == len(want) and out.columns == df.columns



def test_missing_treated_drops_weak_labels_removes_controls_and_filters_features(spark):
    from vitalscope.plans.modelling import missing_treated
    # Made-up rows: 120 controls, 20 cases, 20 weak labels; b and d are mostly
    # missing among controls, c among cases.
    rng = np.random.default_rng(5)
    feats = ["a", "b", "c", "d"]
    rows = []
    for k in range(160):
        label = 1 if k % 8 == 0 else (-1 if k % 8 == 1 else 0)
        probs = {"a": 0.1, "b": 0.7, "c": 0.95 if label == 1 else 0.2, "d": 0.6}
        vals = [None if rng.random() < probs[f] else float(k) for f in feats]
        rows.append({"subject_id": k // 3, "hadm_id": k, "label": label, **dict(zip(feats, vals))})
    df = spark.createDataFrame([tuple(r[c] for c in ["subject_id", "hadm_id", "label", *feats]) for r in rows],
                               "subject_id long, hadm_id long, label int, a double, b double, c double, d double")
    treated, usable = missing_treated(df, feats)
    labelled = [r for r in rows if r["label"] != -1]
    keep = _greedy_bruteforce(labelled, feats, 100, 100, 50.0)
    kept = [r for r in labelled if (r["subject_id"], r["hadm_id"]) in keep]

    def pct(cases: bool, f: str):
        group = [r for r in kept if (r["label"] == 1) == cases]
        return 100.0 * sum(r[f] is None for r in group) / len(group) if group else None

    want = {f for f in feats if (pct(False, f) is None or pct(False, f) <= 50.0)
            and (pct(True, f) is None or pct(True, f) <= 85.0)}
    assert len(keep) < len(labelled)
    assert set(usable) == want
    assert sorted(treated.columns) == sorted(["subject_id", "hadm_id", "label", *want])
    got = {(r["subject_id"], r["hadm_id"]) for r in treated.collect()}
    assert got == keep


# --- chained-equation imputation ----------------------------------------------
def _mice_bruteforce(x, rounds, floor):
    """Deterministic chained equations: every target refit each round on its observed
    rows from the previous round's values, standardised, with a ridge of one; missing cells replaced."""
    obs = ~np.isnan(x)
    cur = np.where(obs, x, np.nanmean(x, axis=0))
    p = x.shape[1]
    for _ in range(rounds):
        nxt = cur.copy()
        for j in range(p):
            if obs[:, j].all():
                continue
            others = [k for k in range(p) if k != j]
            seen = cur[obs[:, j]]
            mean, std = seen.mean(axis=0), seen.std(axis=0)
            z = (cur[:, others] - mean[others]) / std[others]
            zo, yo = z[obs[:, j]], (seen[:, j] - mean[j]) / std[j]
            # The ridge as extra rows that pull every weight to zero.
            beta = np.linalg.lstsq(np.vstack([zo, np.sqrt(len(yo)) * np.eye(p - 1)]), np.append(yo, np.zeros(p - 1)), rcond=None)[0]
            pred = mean[j] + std[j] * (z @ beta)
            if floor is not None:
                pred = np.maximum(pred, floor)
            nxt[:, j] = np.where(obs[:, j], x[:, j], pred)
        cur = nxt
    return cur


def test_mice_matches_bruteforce(spark):
    rng = np.random.default_rng(11)
    n, p = 60, 4
    base = rng.normal(size=(n, 1))
    x = np.hstack([base * (j + 1) + rng.normal(scale=0.3, size=(n, 1)) + 2 for j in range(p)])
    x[rng.random((n, p)) < 0.2] = np.nan
    x[:, 3] = np.where(np.isnan(x[:, 3]), 1.0, x[:, 3])  # one complete column passes through
    rows = [(i, i % 7, *[None if np.isnan(v) else float(v) for v in x[i]]) for i in range(n)]
    feats = [f"c{j}" for j in range(p)]
    df = spark.createDataFrame(rows, "hadm_id long, label int, " + ", ".join(f"{f} double" for f in feats))
    got = mice(df, ["hadm_id"], feats, n_imputations=1, max_iter=4, floor=0.0, noise=False)
    assert got.columns == df.columns
    res = {r["hadm_id"]: [r[f] for f in feats] for r in got.collect()}
    want = _mice_bruteforce(x, 4, 0.0)
    for i in range(n):
        assert res[i] == pytest.approx(list(want[i]), abs=1e-7)


def test_mice_stays_in_range_on_many_collinear_columns(spark):
    """Nearly as many columns as rows, on very different scales."""
    rng = np.random.default_rng(4)
    n, p = 60, 48
    x = rng.random((n, 3)) @ rng.random((3, p)) / 3 + rng.normal(scale=0.01, size=(n, p))
    x = np.clip(x, 0, 1) * 10.0 ** (np.arange(p) % 5)
    hidden = rng.random((n, p)) < 0.3
    feats = [f"c{j}" for j in range(p)]
    rows = [(i, *[None if hidden[i, j] else float(x[i, j]) for j in range(p)]) for i in range(n)]
    df = spark.createDataFrame(rows, "hadm_id long, " + ", ".join(f"{f} double" for f in feats))
    out = np.array([[r[f] for f in feats] for r in mice(df, ["hadm_id"], feats, n_imputations=1, noise=False).orderBy("hadm_id").collect()])
    assert (out.max(axis=0) <= 1.2 * x.max(axis=0)).all()
    assert np.abs((out - x)[hidden] / x.std(axis=0)[np.nonzero(hidden)[1]]).mean() < 0.6


def test_mice_runs_average_and_respect_floor(spark):
    rows = [(i, float(i % 5) if i % 4 else None, float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "hadm_id long, a double, b double")
    out = mice(df, ["hadm_id"], ["a", "b"], n_imputations=5, max_iter=2, floor=0.0).collect()
    assert len(out) == 40
    for r in out:
        assert r["a"] is not None and r["a"] >= 0.0
        if r["hadm_id"] % 4:
            assert r["a"] == pytest.approx(float(r["hadm_id"] % 5))
