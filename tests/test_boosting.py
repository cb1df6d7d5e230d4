"""The booster, the treatment of missing data and their blocks against plain versions that go row by row."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace
from itertools import combinations
from math import factorial

import numpy as np
import pytest

from vitalscope.operators import boosting as B
from vitalscope.operators.blocks import Held, Shared, SmallTable, each
from vitalscope.operators.missing import greedy_removal, removed_rows
from vitalscope.operators.preparation import prepare
from vitalscope.plans.learning import out_of_fold, out_of_fold_by_strategy

NAMES = [f"f{i}" for i in range(6)]


def made_up(n: int = 90, seed: int = 1) -> dict[str, np.ndarray]:
    """Rows with a case or control each, some cells missing and some values frequent."""
    rng = np.random.default_rng(seed)
    x = rng.normal(5, 2, (n, len(NAMES))).round(1)
    y = (x[:, 0] + x[:, 1] * x[:, 2] / 5 + rng.normal(0, 1, n) > 11).astype(float)
    x[rng.random(x.shape) < 0.25] = np.nan
    x[:, 5] = np.where(np.isnan(x[:, 5]), 1.5, x[:, 5])
    return {"key": np.stack([np.arange(n) // 2, np.arange(n)], 1), "y": y, "fold": np.arange(n) // 2 % 5, "x": x}


@pytest.fixture(scope="module")
def table(spark):
    b = made_up()
    rows = [(int(k[0]), int(k[1]), int(y), int(f), *(None if np.isnan(v) else float(v) for v in x)) for k, y, f, x in zip(b["key"], b["y"], b["fold"], b["x"])]
    return spark.createDataFrame(rows, "subject_id long, hadm_id long, y int, fold int, " + ", ".join(f"{n} double" for n in NAMES)).repartition(3).cache()


def plain_tree(z, g, h, s, bounds):
    """Best-first growth with a full search of every leaf; returns (rows, value) per leaf."""
    def best(rows):
        found = (max(s.min_gain, 1e-12), None)
        score = lambda r: g[r].sum()**2 / (h[r].sum() + s.l2)
        for f in range(z.shape[1]):
            for cut in bounds[f]:
                left, right = rows[z[rows, f] <= cut], rows[z[rows, f] > cut]
                if min(len(left), len(right)) >= s.min_rows and min(h[left].sum(), h[right].sum()) >= s.min_hessian:
                    gain = score(left) + score(right) - score(rows)
                    if gain > found[0] + 1e-9:
                        found = (gain, (left, right))
        return found

    leaves = [(np.arange(len(z)), 0, best(np.arange(len(z))))]
    while len(leaves) < (s.leaves or 10**9):
        open_ = [leaf for leaf in leaves if leaf[2][1] and leaf[1] < s.depth]
        if not open_:
            break
        top = max(open_, key=lambda leaf: leaf[2][0])
        leaves = [leaf for leaf in leaves if leaf is not top] + [(r, top[1] + 1, best(r)) for r in top[2][1]]
    return [(r, -s.rate * g[r].sum() / (h[r].sum() + s.l2)) for r, *_ in leaves]


@pytest.mark.parametrize("s", [B.Settings(trees=5, depth=3, row_share=1, column_share=1), B.Settings(trees=4, depth=6, leaves=5, min_rows=4, row_share=1, column_share=1),
                               B.Settings(trees=3, row_share=1, column_share=1, gamma=2.0, alpha=0.25, case_weight=None)])
def test_trees_match_a_search_of_every_leaf(s):
    rows = SmallTable(made_up()).rows(lambda fold: fold >= 0)
    prepare(rows, NAMES)
    model = B.fit_boosted(rows, s)
    b = rows.block
    bounds, weight = B.bin_bounds(rows), np.where(b["y"] == 1, 1.0 if s.case_weight is None else (b["y"] == 0).sum() / b["y"].sum(), 1.0)
    margin = np.full(len(b["y"]), model.base)
    for tree in model.trees:
        g, h = (weight * d for d in B.derivatives(margin, b["y"], s))
        change = np.zeros(len(margin))
        for own, value in plain_tree(b["z"], g, h, s, bounds):
            change[own] = value
        assert np.allclose(tree.value[tree.leaf(b["z"])], change)
        margin += change
    assert np.allclose(model.margin(b["z"]), margin)


def test_growing_trees_takes_less_memory_than_two_copies_of_the_table():
    rng = np.random.default_rng(3)
    z = rng.normal(size=(20_000, 40))
    rows = Held({"key": np.stack([np.arange(len(z))] * 2, 1), "y": (z[:, 0] > 1).astype(float), "z": z})
    tracemalloc.start()
    B.fit_boosted(rows, replace(B.MODEL_B, trees=2))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 2 * z.nbytes


def test_derivatives_follow_from_the_loss():
    margin, y, s, e = np.linspace(-4, 4, 41), np.arange(41) % 2, B.Settings(gamma=2.0, alpha=0.25), 1e-4

    def loss(m):
        q = np.where(y == 1, B.sigmoid(m), 1 - B.sigmoid(m))
        return -np.where(y == 1, 0.25, 0.75) * (1 - q)**2 * np.log(q)

    g, h = B.derivatives(margin, y, s)
    assert np.allclose(g, (loss(margin + e) - loss(margin - e)) / (2 * e), atol=1e-6)
    second = (loss(margin + e) - 2 * loss(margin) + loss(margin - e)) / e**2
    assert np.allclose(h[second > 0], second[second > 0], atol=1e-5) and (h > 0).all()
    # Without focus only half the weight is left of the log loss.
    assert np.allclose(np.array(B.derivatives(margin, y, B.Settings(alpha=0.5))) * 2, B.derivatives(margin, y, B.Settings()))


def test_shapley_values_match_the_sum_over_all_subsets():
    rows = SmallTable(made_up()).rows(lambda fold: fold >= 0)
    prepare(rows, NAMES)
    z = rows.block["z"]
    model = B.fit_boosted(rows, B.Settings(trees=6, depth=4))

    def worth(t, row, known, node=0):
        f = t.feature[node]
        if f < 0:
            return t.value[node]
        left, right = t.left[node], t.right[node]
        if f in known:
            return worth(t, row, known, left if row[f] <= t.bound[node] else right)
        return sum(worth(t, row, known, c) * t.cover[c] / t.cover[node] for c in (left, right))

    values, nothing = B.shapley_values(model, z)
    features = range(z.shape[1])
    for i in (0, 17, 50):
        total = {s: sum(worth(t, z[i], s) for t in model.trees) for k in range(len(features) + 1) for s in map(frozenset, combinations(features, k))}
        for f in features:
            want = sum(factorial(len(s)) * factorial(len(features) - len(s) - 1) / factorial(len(features)) * (total[s | {f}] - v) for s, v in total.items() if f not in s)
            assert abs(values[i, f] - want) < 1e-9
    assert np.allclose(values.sum(1) + nothing, model.margin(z))


def test_missing_cells_are_filled_one_feature_after_another():
    b = made_up()
    rows = SmallTable(b).rows(lambda fold: fold >= 0)
    fitted = prepare(rows, NAMES, rounds=3)
    x = b["x"]
    mean, std, missing = np.nanmean(x, 0), np.nanstd(x, 0), np.isnan(x)
    z = np.where(missing, 0, (x - mean) / std)
    for _ in range(3):
        for j in sorted(np.flatnonzero(missing.any(0)), key=lambda j: (missing[:, j].sum(), NAMES[j])):
            others, seen = [k for k in range(len(NAMES)) if k != j], ~missing[:, j]
            a, t = z[seen][:, others], z[seen, j]
            centred = a - a.mean(0)
            w = np.linalg.solve(centred.T @ centred / len(a) + 0.3 * np.eye(len(others)), centred.T @ (t - t.mean()) / len(a))
            z[~seen, j] = np.maximum(z[~seen][:, others] @ w + t.mean() - a.mean(0) @ w, -mean[j] / std[j])
    assert np.allclose(rows.block["z"], z) and np.allclose(fitted(x), z)


def test_features_missing_together_share_their_sums():
    class Counting(Held):
        totals = 0

        def total(self, part):
            self.totals += 1
            return super().total(part)

    b = made_up()
    b["x"][:, 1:4] = np.where(np.isnan(b["x"][:, :1]), np.nan, np.nan_to_num(b["x"][:, 1:4], nan=5.0))
    one, two = (Counting(dict(b)) for _ in range(2))
    prepare(one, NAMES, 100, 100, rounds=1)
    prepare(two, NAMES, 100, 100, rounds=2)
    assert two.totals - one.totals == 2  # f0 to f3, and f4; f5 has no missing cell


def test_several_strategies_give_the_scores_of_each_alone(table):
    small = {"boosted_a": replace(B.MODEL_A, trees=3)}
    options = {"all": {"models": small, "removal": False}, "smote": {"models": small, "oversampling": "smote"}}
    found = out_of_fold_by_strategy(table, options)
    assert list(found) == list(options)
    for name, own in options.items():
        for together, alone in zip(found[name], out_of_fold(table, **own)):
            assert sorted(together.collect()) == sorted(alone.collect())


def test_a_spread_table_gives_the_same_fit(spark, table):
    s = B.Settings(trees=2, depth=2)

    def fit(rows):
        fitted = prepare(rows, NAMES, rounds=1)
        model = B.fit_boosted(rows, s, lambda b: b["fold"] == 1)
        return np.concatenate([fitted(made_up()["x"]).ravel(), model.margin(fitted(made_up()["x"])), model.losses])

    keep = lambda fold: fold != 2
    small, = each(table, NAMES, lambda t, _: fit(t.rows(keep, removal=True)), [None])
    large, = each(table, NAMES, lambda t, _: fit(t.rows(keep, removal=True)), [None], held_bytes=0)
    assert np.allclose(small, large)


def test_a_small_part_of_a_large_table_is_fitted_in_one_job(spark, table):
    def fit(rows):
        fitted = prepare(rows, NAMES, rounds=1)
        return fitted, B.fit_boosted(rows, B.Settings(trees=20, depth=3), lambda b: b["fold"] == 1)

    work = lambda t, _: t.rows(lambda fold: fold != 2, removal=True).fit(fit)
    (_, small), = Shared(table, NAMES).each(work, [None])
    large = Shared(table, NAMES, held_bytes=0, part_bytes=1 << 20)
    large.each(work, [None])  # stores the part
    spark.sparkContext.setJobGroup("one-fit", "")
    (prepared, again), = large.each(work, [None])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-fit")
    spark.sparkContext.setJobGroup("", "")
    z = prepared(made_up()["x"])
    assert len(jobs) == 1 and np.allclose(small.margin(z), again.margin(z)) and np.allclose(small.losses, again.losses)


def test_removal_in_memory_and_in_spark_agree_where_scores_tie(spark):
    # 102 controls: 66 lack a and 52 lack b, 67 lack c, so that a and b together weigh as much as c.
    null = np.zeros((102, 3), bool)
    null[:66, 0], null[14:66, 1], null[35:, 2] = True, True, True
    order = np.random.default_rng(5).permutation(102)
    key, case = np.stack([order, order], 1), np.zeros(102, bool)
    for batch in (1, 3):
        gone = removed_rows(null, case, key, min_controls=60, batch=batch)
        df = spark.createDataFrame([(int(k), int(k), 0, *(None if m else 1.0 for m in row)) for (k, _), row in zip(key, null)],
                                   "subject_id long, hadm_id long, label int, a double, b double, c double")
        left = {r.hadm_id for r in greedy_removal(df, ["a", "b", "c"], 60, batch, ahead=4).collect()}
        assert left == set(key[~gone, 0].tolist()) and len(left) < 102
