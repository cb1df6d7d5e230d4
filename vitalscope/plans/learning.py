"""Learning risk models from labelled feature tables: treatment of missing data, fits, scores, search and explanations.

All models are fitted by functions that see training rows only: control removal, feature
filter, filling, number of trees, threshold and fit.  Held-out rows are scored by the
fitted object, each on its own.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boosting as B
from ..operators import rankstats as R
from ..operators.blocks import Block, Held, LargeTable, Shared, SmallTable, Spread, each
from ..operators.folds import group_kfold
from ..operators.missing import greedy_removal
from ..operators.oversample import add_cases
from ..operators.preparation import Preparation, prepare
from ..operators.search import RANGES, TRIALS, WAVE, proposals, settings
from ..session import run_dir
from ..sources.sinks import write_table
from ..sources.tables import KEY

N_FOLDS = 5
#: Thresholds are chosen among this many equal steps of the score and kept within the bounds.
STEPS, THRESHOLD_BOUNDS = 10_000, (0.1, 0.7)
MODELS = {"boosted_a": B.MODEL_A, "boosted_b": B.MODEL_B}


def feature_names(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in (*KEY, "label", "y", "fold")]


def labelled(features: DataFrame) -> DataFrame:
    """Cases and controls with ``y`` and a fold that keeps each patient together; written once, since every fit reads it."""
    rows = features.where(F.col("label").isin(0, 1)).withColumn("y", F.col("label").cast("int")).drop("label")
    path = write_table(rows, run_dir(features.sparkSession, "labelled-features"))
    rows = features.sparkSession.read.parquet(path)
    folds = group_kfold(rows.select(*KEY), "subject_id", N_FOLDS)
    return rows.sparkSession.read.parquet(write_table(rows.join(folds, KEY), run_dir(features.sparkSession, "folded-features")))


# --- learning -----------------------------------------------------------------
@dataclass
class Learned:
    """What one fit has learned: the treatment of missing data, models, the weights that stack them, and a threshold per score."""

    preparation: Preparation
    models: dict[str, B.Boosted]
    stack: np.ndarray
    thresholds: dict[str, float]

    def scores(self, x: np.ndarray) -> dict[str, np.ndarray]:
        z = self.preparation(x)
        return combined({name: B.sigmoid(m.margin(z)) for name, m in self.models.items()}, self.stack)


def combined(scores: dict[str, np.ndarray], stack: np.ndarray) -> dict[str, np.ndarray]:
    """The models' scores, with their mean and the stacked score if there are several."""
    if len(scores) < 2:
        return scores
    each_ = np.column_stack(list(scores.values()))
    return scores | {"soft_vote": each_.mean(1), "stacking": B.sigmoid(stack[0] + each_ @ stack[1:])}


def logistic_weights(rows: Held | Spread, columns: Callable[[Block], np.ndarray], rounds: int = 50) -> np.ndarray:
    """Constant and weights of a logistic model on ``columns``, with half the sum of squared weights added to the loss."""
    width = int(rows.total(lambda b: np.array([columns(b).shape[1], 1]))[0] / rows.total(lambda b: np.array([1]))[0])
    w, penalty = np.zeros(width + 1), np.diag([1e-9, *np.ones(width)])
    for _ in range(rounds):
        def step(b: Block, w: np.ndarray = w) -> np.ndarray:
            a = np.column_stack([np.ones(len(b["y"])), columns(b)])
            p = B.sigmoid(a @ w)
            return np.column_stack([a.T @ (p - b["y"]), (a * (p * (1 - p))[:, None]).T @ a])

        sums = rows.total(step)
        move = np.linalg.solve(sums[:, 1:] + penalty, sums[:, 0] + penalty @ w)
        w = w - move / max(1.0, np.abs(move).max())
        if np.abs(move).max() < 1e-9:
            break
    return w


def stacking_weights(rows: Held | Spread, names: Sequence[str]) -> np.ndarray:
    """The logistic model on the scores ``names``."""
    return logistic_weights(rows, lambda b: np.column_stack([b[n] for n in names]))


def score_counts(rows: Held | Spread, name: str, only: Callable[[Block], np.ndarray] | None = None) -> np.ndarray:
    """Controls and cases in each of ``STEPS`` + 1 equal steps of the score ``name``; ``only`` marks the rows that count."""
    def counts(b: Block) -> np.ndarray:
        here = only(b) if only else np.ones(len(b["y"]), bool)
        cell = np.minimum((b[name] * STEPS).astype(np.int64), STEPS)
        return np.stack([np.bincount(cell[here & (b["y"] == g)], minlength=STEPS + 1) for g in (0, 1)])
    return rows.total(counts)


def best_f1(rows: Held | Spread, name: str) -> float:
    """The threshold with the highest F1 for the score ``name``, within the bounds."""
    counts = score_counts(rows, name)
    fp, tp = np.cumsum(counts[:, ::-1], 1)[:, ::-1]
    f1 = 2 * tp / np.maximum(tp + fp + counts[1].sum(), 1)
    return float(np.clip(int(f1.argmax()) / STEPS, *THRESHOLD_BOUNDS))


@dataclass(frozen=True)
class Task:
    """What ``learn`` shall fit on the rows outside the fold ``held_out``.

    ``oversampling`` ("smote" or "adasyn") adds synthetic cases to the rows that a model learns from.
    """

    held_out: int | None = None
    models: dict[str, B.Settings] = field(default_factory=lambda: MODELS)
    removal: bool = True
    limits: tuple[float, float] = (50.0, 85.0)
    oversampling: str | None = None

    @property
    def folds(self) -> list[int]:
        return [f for f in range(N_FOLDS) if f != self.held_out]

    def rows(self, table: SmallTable | LargeTable) -> Held | Spread:
        return table.rows(lambda fold: fold != (-1 if self.held_out is None else self.held_out), self.removal)

    def balanced(self, rows: Held | Spread, marked: Callable[[Block], np.ndarray] | None) -> Held | Spread:
        if self.oversampling:
            rows = rows.copy()
            rows.apply(lambda b: add_cases(b, ~marked(b) if marked else np.ones(len(b["y"]), bool), self.oversampling == "adasyn"))
        return rows


def learn(rows: DataFrame, tasks: Sequence[Task]) -> list[Learned]:
    """Fit everything for each task, all fits side by side.

    Each training fold is scored by models fitted on the other training folds.  These
    scores choose the number of trees, the stacking weights and the thresholds; then the models are
    fitted on all training rows.
    """
    features = feature_names(rows)
    table = Shared(rows, features)
    preparations = table.each(lambda t, task: task.rows(t).fit(lambda r: prepare(r, features, *task.limits)), tasks)

    def filled(t: SmallTable | LargeTable, k: int) -> Held | Spread:
        part = tasks[k].rows(t)
        part.apply(lambda b: b.update(z=preparations[k](b.pop("x"))))
        return part

    def without(t: SmallTable | LargeTable, item: tuple[int, str, int]) -> B.Boosted:
        k, name, fold = item
        inside = lambda b: b["fold"] == fold
        return filled(t, k).fit(lambda r: B.fit_boosted(tasks[k].balanced(r, inside), tasks[k].models[name], inside))

    items = [(k, name, fold) for k, task in enumerate(tasks) for name in task.models for fold in task.folds]
    by_fold = dict(zip(items, table.each(without, items)))

    def final(t: SmallTable | LargeTable, item: tuple[int, str | None]) -> B.Boosted | tuple[np.ndarray, dict[str, float]]:
        k, name = item
        task, part = tasks[k], filled(t, k)
        if name is None:
            return part.fit(lambda r: _weights_and_thresholds(r, {n: {f: by_fold[k, n, f] for f in task.folds} for n in task.models}))
        trees = max(1, round(float(np.mean([len(by_fold[k, name, f].trees) for f in task.folds]))))
        return part.fit(lambda r: B.fit_boosted(task.balanced(r, None), replace(task.models[name], trees=trees)))

    ends = [(k, name) for k, task in enumerate(tasks) for name in (*task.models, None)]
    found = dict(zip(ends, table.each(final, ends)))
    return [Learned(preparations[k], {n: found[k, n] for n in task.models}, *found[k, None]) for k, task in enumerate(tasks)]


def _weights_and_thresholds(rows: Held | Spread, models: dict[str, dict[int, B.Boosted]]) -> tuple[np.ndarray, dict[str, float]]:
    """Stacking weights, and a threshold for each score; every row is scored by the models of its fold."""
    def score(b: Block) -> None:
        for name, by_fold in models.items():
            b[name] = np.zeros(len(b["y"]))
            for fold, model in by_fold.items():
                b[name] = np.where(b["fold"] == fold, B.sigmoid(model.margin(b["z"])), b[name])

    rows.apply(score)
    names = list(models)
    stack = stacking_weights(rows, names) if len(names) > 1 else np.zeros(0)
    rows.apply(lambda b: b.update(combined({n: b[n] for n in names}, stack)))
    return stack, {n: best_f1(rows, n) for n in (*names, *(("soft_vote", "stacking") if len(names) > 1 else ()))}


def scored(rows: DataFrame, learned: dict[int | None, Learned], features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and one column per score; a row is scored by what was learned without its fold (key None: any fold)."""
    shared = rows.sparkSession.sparkContext.broadcast(learned)
    names = list(next(iter(learned.values())).thresholds)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[list(keep)].copy()
            for n in names:
                out[n] = 0.0
            for fold, fitted in shared.value.items():
                here = np.full(len(batch), True) if fold is None else (batch["fold"] == fold).to_numpy()
                if here.any():
                    x = np.stack(batch["x"][here].to_numpy()).astype(float)
                    for n, p in fitted.scores(x).items():
                        out.loc[here, n] = p
            yield out

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in keep), *(f"{n} double" for n in names)])
    columns = list(dict.fromkeys([*keep, *(["fold"] if "fold" in kinds else [])]))
    return rows.select(*columns, F.array(*(F.col(f).cast("double") for f in features)).alias("x")).mapInPandas(score, schema)


def out_of_fold(rows: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """Scores of every row by models that never saw its fold, and the thresholds: ``(key, y, fold, scores)``, ``(model, fold, threshold)``."""
    return out_of_fold_by_strategy(rows, {"": options})[""]


def out_of_fold_by_strategy(rows: DataFrame, strategies: dict[str, dict]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """``out_of_fold`` for several sets of options; all their folds are learned side by side."""
    items = [(name, fold) for name in strategies for fold in range(N_FOLDS)]
    learned = learn(rows, [Task(fold, **strategies[name]) for name, fold in items])
    return {name: scores_and_thresholds(rows, {fold: fitted for (own, fold), fitted in zip(items, learned) if own == name}) for name in strategies}


def scores_and_thresholds(rows: DataFrame, learned: dict[int, Learned]) -> tuple[DataFrame, DataFrame]:
    """What ``out_of_fold`` returns, from what was learned without each fold."""
    features = feature_names(rows)
    thresholds = rows.sparkSession.createDataFrame([(m, f, t) for f, fitted in learned.items() for m, t in fitted.thresholds.items()],
                                                   "model string, fold int, threshold double")
    path = write_table(scored(rows, learned, features, [*KEY, "y", "fold"]), run_dir(rows.sparkSession, "out-of-fold"))
    return rows.sparkSession.read.parquet(path), thresholds


def fit_all(rows: DataFrame, models: dict[str, B.Settings] = MODELS) -> Learned:
    """Everything learned on all rows."""
    return learn(rows, [Task(models=models)])[0]


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.expr(part).cast("double"), F.expr(whole).cast("double")), F.lit(0.0))


def fold_metrics(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per model and fold: the confusion counts at its threshold, what follows from them, and rank metrics."""
    by = ["model", "fold"]
    models = [c for c in scores.columns if c not in (*KEY, "y", "fold")]
    long = scores.unpivot([*KEY, "y", "fold"], models, "model", "score")
    alarm, case = F.col("score") >= F.col("threshold"), F.col("y") == 1
    counts = (long.join(F.broadcast(thresholds), by).groupBy(*by, "threshold")
              .agg(F.count("*").alias("n"), F.count_if(case).alias("n_pos"), F.count_if(alarm & case).alias("tp"), F.count_if(alarm & ~case).alias("fp"),
                   F.count_if(~alarm & case).alias("fn"), F.count_if(~alarm & ~case).alias("tn")))
    cum = R.ranked(long, "score", "y", by)
    ranks = R.auroc(cum, by).select(*by, "auroc").join(R.avg_precision(cum, by), by)
    return counts.join(ranks, by, "left").select(
        *by, "threshold", "n", "n_pos", "tp", "fp", "fn", "tn", _ratio("tp", "tp + fp").alias("precision"), _ratio("tp", "tp + fn").alias("recall"),
        _ratio("2 * tp", "2 * tp + fp + fn").alias("f1"), _ratio("tp + tn", "n").alias("accuracy"), "auroc", "avg_precision")


# --- preprocessed table -----------------------------------------------------------
def treated(rows: DataFrame) -> tuple[DataFrame, Preparation]:
    """Rows left after control removal, and the treatment of missing data learned on them."""
    features = feature_names(rows)
    path = run_dir(rows.sparkSession, "rows-after-removal")
    left = greedy_removal(rows.withColumn("label", F.col("y")), features).drop("label")
    left = rows.sparkSession.read.parquet(write_table(left, path))
    return left, each(left, features, lambda table, _: table.rows(lambda fold: fold >= 0).fit(lambda r: prepare(r, features)), [None])[0]


def filled_values(left: DataFrame, preparation: Preparation) -> DataFrame:
    """One row per admission and kept feature: the value in its own unit, and whether it was filled in."""
    names = preparation.kept_features

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not names:
                continue
            x = np.stack(batch["x"].to_numpy()).astype(float)
            value, missing = preparation.in_own_units(x, preparation(x)), np.isnan(x[:, preparation.kept])
            out = pd.DataFrame({c: np.repeat(batch[c].to_numpy(), len(names)) for c in (*KEY, "y")}).rename(columns={"y": "label"})
            yield out.assign(feature=np.tile(np.array(names, object), len(batch)), value=value.ravel(), imputed=missing.ravel())

    cells = F.array(*(F.col(f).cast("double") for f in preparation.features)).alias("x")
    return left.select(*KEY, "y", cells).mapInPandas(fill, "subject_id long, hadm_id long, label int, feature string, value double, imputed boolean")


# --- saved models -----------------------------------------------------------------
def save(spark: SparkSession, fitted: Learned, path: str) -> None:
    """Write a fitted object as text, for ``load``."""
    text = json.dumps(asdict(fitted), default=lambda v: v.tolist())
    write_table(spark.createDataFrame([(text,)], "fitted string"), path)


def load(spark: SparkSession, path: str) -> Learned:
    """A fitted object that gives the scores it gave when it was saved."""
    d = json.loads(spark.read.parquet(path).first()["fitted"])
    whole = lambda values: np.array(values, np.int64)
    prep = d["preparation"]
    preparation = Preparation(prep["features"], whole(prep["kept"]), np.array(prep["mean"]), np.array(prep["scale"]), [(j, np.array(w), c) for j, w, c in prep["steps"]])
    tree = lambda t: B.Tree(**{k: whole(v) if k in ("feature", "left", "right") else np.array(v, float) for k, v in t.items()})
    models = {name: B.Boosted(m["base"], [tree(t) for t in m["trees"]], m["losses"]) for name, m in d["models"].items()}
    return Learned(preparation, models, np.array(d["stack"]), d["thresholds"])


# --- parameter search ---------------------------------------------------------------
Trial = tuple[dict[str, float], float]


def search(rows: DataFrame, names: Sequence[str] = tuple(MODELS), trials: int = TRIALS) -> dict[str, list[Trial]]:
    """Parameters and score of every trial, per model; the score is the mean of minus the log loss over the held-out folds.

    Trials run in waves: those of a wave are fitted side by side, on all folds at once.
    """
    features, folds = feature_names(rows), range(N_FOLDS)
    table = Shared(rows, features)
    treatments = table.each(lambda t, fold: t.rows(lambda f: f != fold, removal=True).fit(lambda r: prepare(r, features)), folds)

    def loss(table: SmallTable | LargeTable, item: tuple[str, dict[str, float], int]) -> float:
        name, values, fold = item
        fill = lambda b: b.update(z=treatments[fold](b.pop("x")))
        learning, held_out = table.rows(lambda f: f != fold, removal=True), table.rows(lambda f: f == fold)
        learning.apply(fill)
        held_out.apply(fill)
        model = learning.fit(lambda r: B.fit_boosted(r, settings(MODELS[name], values)))
        total, n = held_out.total(lambda b: np.array([B.log_loss(model.margin(b["z"]), b["y"]).sum(), len(b["y"])]))
        return -total / n if n else np.nan

    found: dict[str, list[Trial]] = {name: [] for name in names}
    while len(found[names[0]]) < trials:
        wave = min(WAVE, trials - len(found[names[0]]))
        asked = [(name, values) for name in names for values in proposals(RANGES[name], found[name], wave, seed=len(found[name]))]
        losses = np.array(table.each(loss, [(*a, f) for a in asked for f in folds])).reshape(len(asked), -1)
        for (name, values), own in zip(asked, losses):
            found[name].append((values, float(np.nanmean(own))))
    return found


def trial_table(spark: SparkSession, found: dict[str, list[Trial]]) -> DataFrame:
    """One row per model, trial and parameter."""
    return spark.createDataFrame([(name, i, p, float(v), score) for name, tried in found.items() for i, (values, score) in enumerate(tried) for p, v in values.items()],
                                 "model string, trial int, parameter string, value double, cv_score double")


def best_trials(found: dict[str, list[Trial]]) -> dict[str, Trial]:
    return {name: max(tried, key=lambda t: t[1]) for name, tried in found.items()}


# --- explanations -------------------------------------------------------------------
def explained(rows: DataFrame, fitted: Learned, features: Sequence[str]) -> DataFrame:
    """Exact Shapley values of every row and kept feature for each model's log-odds."""
    preparation, names = fitted.preparation, fitted.preparation.kept_features

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not names:
                continue
            x = np.stack(batch["x"].to_numpy()).astype(float)
            z = preparation(x)
            value = preparation.in_own_units(x, z)
            for name, model in fitted.models.items():
                each_, nothing = B.shapley_values(model, z)
                out = pd.DataFrame({"model": name, **{k: np.repeat(batch[k].to_numpy(), len(names)) for k in KEY}})
                yield out.assign(feature=np.tile(np.array(names, object), len(batch)), value=value.ravel(), contribution=each_.ravel(),
                                 base_value=nothing, margin=np.repeat(model.margin(z), len(names)))

    cells = F.array(*(F.col(f).cast("double") for f in features)).alias("x")
    return rows.select(*KEY, cells).mapInPandas(explain, "model string, subject_id long, hadm_id long, feature string, value double, "
                                                         "contribution double, base_value double, margin double")
