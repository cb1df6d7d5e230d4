"""Fits, selections and reports on a made-up feature table whose label depends on two known features."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalscope.operators import boosting as B
from vitalscope.operators.oversample import add_cases
from vitalscope.plans import learning as L
from vitalscope.plans import modelling, study
from vitalscope.session import run_dir

FEATURES = ["noise1", "noise2", "signal", "weak"]
SMALL = {"boosted_a": B.Settings(trees=25, depth=3, rate=0.2), "boosted_b": B.Settings(trees=25, depth=3, rate=0.2, leaves=4)}


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up feature rows: several admissions per patient, a few missing cells, one admission without any value.
    rng, out = np.random.default_rng(21), []
    for k in range(241):
        noise1, noise2, signal, weak = rng.normal(5, 1, 4).tolist()
        label = int(signal + 0.5 * weak + rng.normal(scale=0.3) > 8.1)
        out.append((k // 3, k, label, noise1, None if k % 9 == 0 else noise2, signal, None if k % 17 == 0 else weak))
    out[-1] = (*out[-1][:3], None, None, None, None)
    df = spark.createDataFrame([*out, (500, 500, -1, 1.0, 1.0, 1.0, 1.0)], "subject_id long, hadm_id long, label int, " + ", ".join(f"{f} double" for f in FEATURES))
    return L.labelled(df)


@pytest.fixture(scope="module")
def oof(rows):
    scores, thresholds = L.out_of_fold(rows, models=SMALL)
    return scores.cache(), thresholds.cache()


def test_every_row_is_scored_once_without_its_patient(rows, oof):
    scores, thresholds = oof
    assert scores.count() == scores.select("hadm_id").distinct().count() == 241
    assert scores.groupBy("subject_id").agg(F.count_distinct("fold").alias("k")).where("k > 1").isEmpty()
    folds = L.fold_metrics(scores, thresholds).toPandas()
    assert (folds.groupby("model").n.sum() == 241).all() and (folds.tp + folds.fn == folds.n_pos).all() and folds.threshold.between(0.1, 0.7).all()
    assert (folds.groupby("model").auroc.mean() > 0.85).all() and len(folds) == 20


def test_held_out_values_change_no_threshold(rows, oof):
    _, thresholds = oof
    other = rows.select("subject_id", "hadm_id", "fold", F.when(F.col("fold") == 2, 1 - F.col("y")).otherwise(F.col("y")).alias("y"),
                        *(F.when(F.col("fold") == 2, F.lit(99.0)).otherwise(F.col(f)).alias(f) for f in FEATURES))
    _, changed = L.out_of_fold(other, models=SMALL)
    own = lambda t: {(r.model, r.threshold) for r in t.where("fold = 2").collect()}
    assert own(changed) == own(thresholds)


def test_a_saved_model_gives_the_same_scores(spark, rows):
    fitted = L.fit_all(rows, SMALL)
    path = run_dir(spark, "saved")
    L.save(spark, fitted, path)
    x = np.array([[np.nan, 1, 2, 3], [4, 5, 6, np.nan], [np.nan] * 4])
    before, after = fitted.scores(x), L.load(spark, path).scores(x)
    assert before.keys() == after.keys() and all((before[k] == after[k]).all() for k in before)


def test_report_follows_from_the_written_scores(spark, rows):
    out = run_dir(spark, "report")
    report = {(r.model, r.metric): r.value for r in study.model_report(rows, out).collect()}
    scores = spark.read.parquet(f"{out}/scores").toPandas()
    for model in L.MODELS:
        p, y = scores[model].to_numpy(), scores.label.to_numpy()
        assert abs(report[model, "brier"] - ((p - y)**2).mean()) < 1e-9 and report[model, "tp"] == ((p >= report[model, "threshold"]) & (y == 1)).sum()
        wins = (p[y == 1][:, None] > p[y == 0]).mean() + (p[y == 1][:, None] == p[y == 0]).mean() / 2
        assert abs(report[model, "auroc"] - wins) < 1e-9
        assert report[model, "tp"] + report[model, "fn"] == y.sum()
    assert report["boosted_a", "delong_p"] == report["boosted_b", "delong_p"]


def test_explanations_add_up_to_the_margin(spark, rows):
    table = study.explanation_report(rows, run_dir(spark, "explained")).toPandas()
    sums = table.groupby(["model", "hadm_id"]).agg(c=("contribution", "sum"), base=("base_value", "first"), margin=("margin", "first"))
    assert np.allclose(sums.c + sums.base, sums.margin) and table.groupby("model").base_value.nunique().eq(1).all()


def test_synthetic_cases_balance_the_rows_to_learn_from():
    rng = np.random.default_rng(0)
    for adaptive in (False, True):
        b = {"z": rng.normal(size=(60, 3)), "y": (np.arange(60) < 12).astype(float), "key": np.stack([np.arange(60)] * 2, 1), "fold": np.arange(60) % 5}
        case, learns = b["z"][:12].copy(), np.arange(60) % 5 != 1
        add_cases(b, learns, adaptive)
        made = b["z"][60:]
        assert abs(len(made) - (learns.sum() - 2 * learns[:12].sum())) <= (10 if adaptive else 0) and (b["y"][60:] == 1).all()
        assert (made >= case.min(0)).all() and (made <= case.max(0)).all() and len(np.unique(b["key"], axis=0)) == len(b["key"])


def test_stacking_weighs_the_informative_score(rows):
    scores = rows.select("subject_id", "hadm_id", "y", "fold", *((1 / (1 + F.exp(5 - F.coalesce(f, F.lit(5.0))))).alias(n) for n, f in (("boosted_a", "signal"), ("boosted_b", "noise1"))))
    weight = {r.score: r.weight for r in modelling.fit_stacker(scores).collect()}
    assert weight["boosted_a"] > 1 > abs(weight["boosted_b"])
