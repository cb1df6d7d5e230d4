"""The prediction study on the second hospital: its features, reports on its models, and their use elsewhere."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.items import LAB_ITEMS, VITAL_ITEMS, variable_of
from ..operators import boosting as B
from ..operators import rankstats as R
from ..operators.blocks import Held, LargeTable, SmallTable, Spread, each
from ..operators.compare import to_long, welch_from_long
from ..operators.folds import group_kfold
from ..operators.joins import bounded_broadcast, hours_between, minutes_between
from ..operators.oversample import add_cases
from ..operators.preparation import kept_features, prepare
from ..operators.search import TRIALS, settings
from ..session import run_dir
from ..sources.cohort import cohort_build
from ..sources.sinks import write_table
from ..sources.tables import KEY, Tables
from . import scoring as S
from .extraction import LOOKBACK_HOURS, MEASUREMENT_COLUMNS, lookback_join, measurement_rows, procedure_time, reference_times
from .features import entity_features, wide_derived
from .learning import (MODELS, N_FOLDS, Learned, Task, best_trials, explained, feature_names, filled_values, fit_all, fold_metrics, labelled, learn,
                       out_of_fold, out_of_fold_by_strategy, save, scored, scores_and_thresholds, search, treated, trial_table)

# --- features -----------------------------------------------------------------
def study_measurements(tables: Tables) -> DataFrame:
    """The second hospital's vital signs and blood gases with a numeric value, named by variable."""
    wanted = F.col("itemid").isin([*VITAL_ITEMS, *LAB_ITEMS]) & F.col("valuenum").isNotNull() & ~F.isnan("valuenum")
    kind = F.when(F.col("itemid").isin(list(VITAL_ITEMS)), "vital").otherwise("abg")
    return (tables.read("study_measurements").select(*MEASUREMENT_COLUMNS).where(wanted)
            .withColumn("data_type", kind).withColumn("var_name", variable_of("itemid")))


def study_anchors(tables: Tables) -> DataFrame:
    return tables.read("study_admissions").select(*KEY, "label", "reference_time").where("reference_time is not null").distinct()


def study_rows(tables: Tables) -> DataFrame:
    """Cases and controls of the second hospital with their 288 engineered features and folds."""
    return labelled(entity_features(wide_derived(lookback_join(study_measurements(tables), study_anchors(tables)))))


# --- preprocessed table and reports on out-of-fold scores ---------------------------------------------------
def preprocessed(rows: DataFrame, out_dir: str) -> DataFrame:
    """The preprocessed feature table; written under ``out_dir`` with a list of the features kept and left out."""
    left, preparation = treated(rows)
    spark, kept = rows.sparkSession, set(preparation.kept_features)
    write_table(spark.createDataFrame([(f, f in kept) for f in preparation.features], "feature string, kept boolean"), f"{out_dir}/features")
    return spark.read.parquet(write_table(filled_values(left, preparation), f"{out_dir}/preprocessed"))


def model_report(rows: DataFrame, out_dir: str) -> DataFrame:
    """All metrics of both models over their pooled out-of-fold scores; writes what they follow from, curves and error analysis."""
    a, b = MODELS
    scores, thresholds = out_of_fold(rows)
    spark = rows.sparkSession
    thresholds = spark.read.parquet(write_table(thresholds.where(F.col("model").isin(a, b)), f"{out_dir}/fold_thresholds"))
    scores = spark.read.parquet(write_table(scores.select(*KEY, "fold", F.col("y").alias("label"), a, b), f"{out_dir}/scores")).withColumnRenamed("label", "y")
    folds = spark.read.parquet(write_table(fold_metrics(scores, thresholds), f"{out_dir}/fold_metrics"))
    detail = folds.select("model", "fold", F.lit("f1").alias("metric"), F.col("f1").alias("value"))
    tests = S.delong(scores, a, b).select(F.col("p_value").alias("delong_p")).crossJoin(S.paired_ttest(detail, a, b, "f1").select(F.col("p_value").alias("f1_ttest_p")))
    out = []
    for model in (a, b):
        own = scores.select(*KEY, "y", F.col(model).alias("p"))
        write_table(S.calibration_curve(own), f"{out_dir}/calibration_{model}")
        write_table(S.decision_curve(own), f"{out_dir}/decision_curve_{model}")
        mean = folds.where(F.col("model") == model).agg(F.avg("threshold").alias("threshold"), F.avg("f1").alias("f1_mean")).first()
        write_table(errors_by_feature(own.join(rows.drop("y", "fold"), KEY), feature_names(rows), mean["threshold"]), f"{out_dir}/error_analysis_{model}")
        one = (S.auroc(own).select("auroc").crossJoin(S.avg_precision(own)).crossJoin(S.brier(own)).crossJoin(S.confusion(own, mean["threshold"])).crossJoin(tests)
               .withColumns({"threshold": F.lit(mean["threshold"]), "f1_mean": F.lit(mean["f1_mean"])}))
        metrics = ["auroc", "avg_precision", "brier", "threshold", "tp", "fp", "fn", "tn", "f1_mean", "delong_p", "f1_ttest_p"]
        out.append(one.select(F.lit(model).alias("model"), *(F.col(m).cast("double") for m in metrics)).unpivot(["model"], metrics, "metric", "value"))
    return out[0].unionByName(out[1])


def errors_by_feature(scored_rows: DataFrame, features: Sequence[str], threshold: float) -> DataFrame:
    """Welch test per feature of missed against caught cases, and of false alarms against true negatives."""
    alarm = F.col("p") >= threshold
    sides = scored_rows.withColumn("analysis", F.when(F.col("y") == 1, "missed_vs_caught").otherwise("false_alarm_vs_true_negative")).withColumn(
        "grp", F.when((F.col("y") == 1) != alarm, 1).otherwise(2))
    return welch_from_long(to_long(sides, ["analysis", "grp"], features), ["analysis"])


def ablation_report(rows: DataFrame) -> DataFrame:
    """What control removal and asymmetric missing-rate limits change: sizes of the whole table, and means over held-out folds."""
    features, spark = feature_names(rows), rows.sparkSession
    strategies = {"baseline": (False, (50.0, 50.0)), "removal": (True, (50.0, 50.0)), "proposed": (True, (50.0, 85.0))}

    def sizes(table: SmallTable | LargeTable, strategy: str) -> tuple:
        removal, limits = strategies[strategy]
        left = table.rows(lambda fold: fold >= 0, removal)
        cases, n = left.total(lambda b: np.array([b["y"].sum(), len(b["y"])]))
        return strategy, int(n - cases), int(cases), len(kept_features(left, *limits))

    out = spark.createDataFrame(each(rows, features, sizes, list(strategies)), "strategy string, n_controls long, n_cases long, n_features long")
    metrics = ["auroc", "avg_precision", "precision", "recall", "f1", "accuracy"]
    means = None
    options = {name: {"models": {"boosted_a": B.MODEL_A}, "removal": removal, "limits": limits} for name, (removal, limits) in strategies.items()}
    for name, scores in out_of_fold_by_strategy(rows, options).items():
        folds = fold_metrics(*scores)
        # Without a case or a control in a fold precision and recall say nothing about it.
        own = folds.agg(*(F.avg(m).alias(m) for m in metrics)).withColumn("strategy", F.lit(name))
        means = own if means is None else means.unionByName(own)
    known = F.col("n_features") > 0
    return out.join(means, "strategy").select("strategy", "n_controls", "n_cases", "n_features", *(F.when(known, F.col(m)).alias(m) for m in metrics))


IMBALANCE = {"none": {}, "class_weight": {"case_weight": 1.0}, "focal": {"gamma": 2.0, "alpha": 0.25}, "smote": {}, "adasyn": {}}


def imbalance_report(rows: DataFrame) -> DataFrame:
    """Ways to train on few cases, compared on held-out folds; the synthetic cases are only learned from."""
    features, spark, out = feature_names(rows), rows.sparkSession, None
    added = {strategy: strategy if strategy in ("smote", "adasyn") else None for strategy in IMBALANCE}

    def sizes(table: SmallTable | LargeTable, item: tuple[str, int]) -> tuple[str, int, int, int]:
        strategy, fold = item
        left = table.rows(lambda f: f != fold, removal=True)
        if added[strategy]:
            prepare(left, features)
            left.apply(lambda b: add_cases(b, np.ones(len(b["y"]), bool), added[strategy] == "adasyn"))
        cases, n = left.total(lambda b: np.array([b["y"].sum(), len(b["y"])]))
        return strategy, fold, int(cases), int(n - cases)

    every = [(strategy, fold) for strategy in IMBALANCE for fold in range(N_FOLDS)]
    trained = spark.createDataFrame(each(rows, features, sizes, every), "strategy string, fold int, train_pos long, train_neg long")
    options = {strategy: {"models": {"boosted_a": replace(B.MODEL_A, **{"case_weight": None} | own)}, "oversampling": added[strategy]} for strategy, own in IMBALANCE.items()}
    for strategy, (scores, thresholds) in out_of_fold_by_strategy(rows, options).items():
        brier = scores.groupBy("fold").agg(F.avg(F.pow(F.col("boosted_a") - F.col("y"), 2)).alias("brier"))
        own = fold_metrics(scores, thresholds).join(trained.where(F.col("strategy") == strategy), "fold").join(brier, "fold")
        out = own if out is None else out.unionByName(own)
    return out.select("strategy", "fold", "n", "n_pos", "train_pos", "train_neg", "threshold", "precision", "recall", "f1", "accuracy", "auroc", "avg_precision", "brier")


def final_models(rows: DataFrame, out_dir: str, trials: int = TRIALS) -> DataFrame:
    """The best parameters of both models; writes every trial, the best parameters and the models refitted on all rows."""
    features, spark = feature_names(rows), rows.sparkSession
    found = search(rows, trials=trials)
    write_table(trial_table(spark, found), f"{out_dir}/trials")
    best = best_trials(found)

    def refit(table: SmallTable | LargeTable, _: None) -> Learned:
        left = table.rows(lambda fold: fold >= 0, removal=True)

        def both(r: Held | Spread) -> Learned:
            preparation = prepare(r, features)
            return Learned(preparation, {name: B.fit_boosted(r, settings(MODELS[name], values)) for name, (values, _) in best.items()}, np.array([0.0, 1.0, 1.0]), {})

        return left.fit(both)

    save(spark, each(rows, features, refit, [None])[0], f"{out_dir}/models")
    out = spark.createDataFrame([(name, p, float(v), score, len(found[name])) for name, (values, score) in best.items() for p, v in values.items()],
                                "model string, parameter string, value double, cv_score double, n_trials int")
    return spark.read.parquet(write_table(out, f"{out_dir}/best_parameters"))


# --- explanations -------------------------------------------------------------------
def explanation_report(rows: DataFrame, out_dir: str) -> DataFrame:
    """Exact Shapley values of every admission and feature for both models, fitted on the preprocessed table."""
    spark = rows.sparkSession
    left, _ = treated(rows)
    features = feature_names(rows)
    fitted = learn(left, [Task(removal=False)])[0]
    save(spark, fitted, f"{out_dir}/models")
    report = explained(left, fitted, features)
    report = spark.read.parquet(write_table(report, f"{out_dir}/explanations"))
    strength = report.groupBy("model", "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    write_table(strength.withColumn("rank", F.row_number().over(Window.partitionBy("model").orderBy(F.desc("mean_abs_contribution"), "feature"))), f"{out_dir}/feature_ranking")
    risk = report.select("model", *KEY, (1 / (1 + F.exp(-F.col("margin")))).alias("p")).distinct().join(left.select(*KEY, "y"), KEY)
    examples = [S.exemplar_cases(risk.where(F.col("model") == m), fitted.thresholds[m]).withColumn("model", F.lit(m)) for m in fitted.models]
    write_table(examples[0].unionByName(examples[1]), f"{out_dir}/example_cases")
    return report


# --- use elsewhere ------------------------------------------------------------------
def external_validation(rows: DataFrame, tables: Tables, out_dir: str) -> DataFrame:
    """The models of one hospital on another's labelled admissions; needs no weak-label list."""
    spark, features = rows.sparkSession, feature_names(rows)
    # The model for the other hospital and those of the folds are learned side by side.
    fitted, *by_fold = learn(rows, [Task(fold) for fold in (None, *range(N_FOLDS))])
    save(spark, fitted, f"{out_dir}/models")
    long = lookback_join(measurement_rows(tables), reference_times(tables, cohort_build(tables, weak_labels=False)))
    long = spark.read.parquet(write_table(long, f"{out_dir}/measurements"))
    test = entity_features(wide_derived(long)).withColumn("y", F.col("label").cast("int"))
    scores = scored(test, {None: fitted}, features, [*KEY, "y"])
    n = long.groupBy(*KEY).agg(F.count("*").alias("n_measurements"))
    out = scores.join(n, KEY).select(*KEY, "y", "n_measurements", F.col("soft_vote").alias("score"), (F.col("soft_vote") >= fitted.thresholds["soft_vote"]).alias("alarm"))
    out = spark.read.parquet(write_table(out, f"{out_dir}/scores"))
    home, _ = scores_and_thresholds(rows, dict(enumerate(by_fold)))
    metrics = None
    for hospital, own in (("training", home.select(*KEY, "y", F.col("soft_vote").alias("p"))), ("test", out.select(*KEY, "y", F.col("score").alias("p")))):
        one = S.auroc(own).select("auroc").crossJoin(S.avg_precision(own)).crossJoin(S.brier(own)).withColumn("hospital", F.lit(hospital))
        metrics = one if metrics is None else metrics.unionByName(one)
    write_table(metrics, f"{out_dir}/metrics")
    write_table(S.calibration_curve(out.withColumnRenamed("score", "p")), f"{out_dir}/calibration")
    return out


def subgroups(tables: Tables) -> DataFrame:
    """``(key, attribute, subgroup)``: the groups that an admission belongs to; case and outer blanks don't matter."""
    clean = lambda c: F.upper(F.trim(F.col(c)))
    code = F.concat(F.lit("ICD"), F.col("icd_version").cast("string"), F.lit(":"), F.substring(F.replace(clean("icd_code"), F.lit("."), F.lit("")), 1, 3))
    parts = [tables.admissions.select(*KEY, F.lit(a).alias("attribute"), clean(a).alias("subgroup")) for a in ("admission_type", "insurance")]
    parts.append(tables.read("icustays").select(*KEY, F.lit("first_careunit").alias("attribute"), clean("first_careunit").alias("subgroup")))
    parts.append(tables.read("diagnoses_icd").select(*KEY, F.lit("diagnosis").alias("attribute"), code.alias("subgroup")))
    return reduce(DataFrame.unionByName, parts).where("subgroup is not null").distinct()


def subgroup_report(validated: DataFrame, tables: Tables) -> DataFrame:
    """Recall, false alarms and rank accuracy of a validated model, overall and per subgroup."""
    by = ["attribute", "subgroup"]
    rows = validated.join(subgroups(tables), KEY).select(*by, "y", "score", "alarm").unionByName(
        validated.select(F.lit("all").alias("attribute"), F.lit("ALL").alias("subgroup"), "y", "score", "alarm"))
    share = lambda y: F.try_divide(F.count_if(F.col("alarm") & (F.col("y") == y)).cast("double"), F.count_if(F.col("y") == y))
    counts = rows.groupBy(*by).agg(F.count("*").alias("n"), F.count_if(F.col("y") == 1).alias("n_pos"), share(1).alias("recall"), share(0).alias("false_alarm_rate"),
                                   F.avg("score").alias("mean_score"))
    ranks = R.auroc(R.ranked(rows, "score", "y", by), by).select(*by, "auroc")
    return counts.join(ranks, by, "left").select(*by, "n", "n_pos", "recall", "false_alarm_rate", "auroc", "mean_score")


def stay_measurements(tables: Tables) -> DataFrame:
    """Each measurement once for every full hour, from the third after admission to the unit, whose three-hour lookback holds it.

    The stay and the number of the hour take the places of patient and admission.
    """
    stays = tables.read("icustays").select(*KEY, "stay_id", "intime", "outtime").distinct()
    m, s = measurement_rows(tables).alias("m"), bounded_broadcast(stays).alias("s")
    hours = lambda end: F.timestamp_diff("MICROSECOND", F.col("intime"), end) / F.lit(3_600_000_000.0)
    first = F.greatest(F.lit(LOOKBACK_HOURS), F.ceil(hours(F.col("charttime"))))
    last = F.floor(F.least(hours(F.col("charttime")) + LOOKBACK_HOURS, hours(F.col("outtime"))))
    at = m.join(s, (F.col("m.subject_id") == F.col("s.subject_id")) & (F.col("m.hadm_id") == F.col("s.hadm_id"))).where(last >= first)
    each_hour = at.select("s.*", *(f"m.{c}" for c in ("charttime", "itemid", "valuenum", "var_name", "data_type")), F.explode(F.sequence(first, last)).alias("hour"))
    scored_at = F.timestamp_add("HOUR", F.col("hour").cast("int"), F.col("intime"))
    return each_hour.select(F.col("subject_id").alias("patient"), F.col("hadm_id").alias("admission"), F.col("stay_id").alias("subject_id"), F.col("hour").alias("hadm_id"),
                            "charttime", "itemid", "valuenum", "var_name", "data_type", scored_at.alias("reference_time"),
                            minutes_between(F.col("charttime"), scored_at).alias("minutes_before_ref"), F.lit(0).alias("label"))


def early_warning_replay(rows: DataFrame, tables: Tables, out_dir: str) -> DataFrame:
    """The risk of every stay at every full hour with measurements, as the model would have given it then."""
    spark = rows.sparkSession
    fitted = fit_all(rows, {"boosted_a": B.MODEL_A})
    long = spark.read.parquet(write_table(stay_measurements(tables), f"{out_dir}/measurements"))
    hours = long.groupBy(*KEY, "patient", "admission", F.col("reference_time").alias("scored_at")).agg(F.count("*").alias("n_measurements"))
    risks = scored(entity_features(wide_derived(long)), {None: fitted}, feature_names(rows), KEY)
    out = hours.join(risks, KEY).select(F.col("subject_id").alias("stay_id"), F.col("patient").alias("subject_id"), F.col("admission").alias("hadm_id"), "scored_at", "n_measurements",
                                        F.col("boosted_a").alias("risk"), (F.col("boosted_a") >= fitted.thresholds["boosted_a"]).alias("alarm"))
    out = spark.read.parquet(write_table(out, f"{out_dir}/risks"))
    first = out.where("alarm").groupBy("stay_id", *KEY).agg(F.min("scored_at").alias("first_alarm"))
    write_table(first, f"{out_dir}/first_alarms")
    write_table(first.join(procedure_time(tables), KEY).withColumn("hours_to_placement", hours_between("first_alarm", "procedure_time")), f"{out_dir}/alarm_to_placement")
    intime = tables.read("icustays").select("stay_id", "intime").distinct()
    day = F.floor(hours_between("intime", "scored_at") / 24).cast("int")
    write_table(out.join(intime, "stay_id").groupBy(day.alias("day_of_stay")).agg(F.count_if("alarm").alias("alarms"), F.count("*").alias("scores")), f"{out_dir}/alarms_per_day")
    return out


LEADS = (0, 15, 30, 45, 60)


def lead_time_report(rows: DataFrame, tables: Tables, out_dir: str) -> DataFrame:
    """Accuracy of the fold models when measurements end some minutes before the event."""
    spark, features, folds = rows.sparkSession, feature_names(rows), range(N_FOLDS)
    learned = dict(zip(folds, learn(rows, [Task(fold, {"boosted_a": B.MODEL_A}) for fold in folds])))
    measured, anchors = study_measurements(tables), study_anchors(tables).where(F.col("label").isin(0, 1))
    fold_of = group_kfold(anchors.select(*KEY), "subject_id", N_FOLDS)
    known = rows.select(*KEY, F.col("fold").alias("own_fold"))
    parts = None
    for lead in LEADS:
        long = spark.read.parquet(write_table(lookback_join(measured, anchors.withColumn("reference_time", F.timestamp_add("MINUTE", F.lit(-lead), F.col("reference_time")))), f"{out_dir}/measurements_{lead}"))
        table = (entity_features(wide_derived(long)).withColumn("y", F.col("label").cast("int")).join(fold_of, KEY).join(known, KEY, "left")
                 .withColumn("fold", F.coalesce("own_fold", "fold")))
        one = (scored(table, learned, features, [*KEY, "y", "fold"]).join(long.groupBy(*KEY).agg(F.count("*").alias("n_measurements")), KEY)
               .withColumn("lead_minutes", F.lit(lead)))
        parts = one if parts is None else parts.unionByName(one)
    thresholds = spark.createDataFrame([(f, l.thresholds["boosted_a"]) for f, l in learned.items()], "fold int, threshold double")
    alarms = parts.join(F.broadcast(thresholds), "fold").select("lead_minutes", *KEY, "y", "n_measurements", F.col("boosted_a").alias("score"), (F.col("boosted_a") >= F.col("threshold")).alias("alarm"))
    alarms = spark.read.parquet(write_table(alarms, f"{out_dir}/alarms"))
    write_table(alarms.where("y = 1").groupBy(*KEY).agg(F.max(F.when(F.col("alarm"), F.col("lead_minutes"))).alias("longest_lead")), f"{out_dir}/longest_leads")
    cum = R.ranked(alarms, "score", "y", ["lead_minutes"])
    rate = lambda group: F.try_divide(F.count_if(F.col("alarm") & group).cast("double"), F.count_if(group))
    counts = alarms.groupBy("lead_minutes").agg(F.count("*").alias("n_admissions"), F.count_if(F.col("y") == 1).alias("n_cases"), F.sum("n_measurements").alias("n_measurements"),
                                                rate(F.col("y") == 1).alias("recall"), rate(F.col("y") == 0).alias("false_alarm_rate"))
    ranks = R.auroc(cum, ["lead_minutes"]).select("lead_minutes", "auroc").join(R.avg_precision(cum, ["lead_minutes"]), "lead_minutes")
    every = spark.createDataFrame([(lead,) for lead in LEADS], "lead_minutes int")
    return (every.join(counts, "lead_minutes", "left").join(ranks, "lead_minutes", "left").fillna(0, ["n_admissions", "n_cases", "n_measurements"])
            .select("lead_minutes", "n_admissions", "n_cases", "n_measurements", "auroc", "avg_precision", "recall", "false_alarm_rate"))


# --- (spark, folder) entry points ------------------------------------------------------
def _rows(spark: SparkSession, root: str) -> DataFrame:
    return study_rows(Tables(spark, root))


def run_preprocess_features_fixed(spark, root):
    return preprocessed(_rows(spark, root), run_dir(spark, "preprocess_features_fixed"))


def run_cv_threshold_metrics(spark, root):
    return fold_metrics(*out_of_fold(_rows(spark, root)))


def run_model_report(spark, root):
    return model_report(_rows(spark, root), run_dir(spark, "model_report"))


def run_ablation_report(spark, root):
    return ablation_report(_rows(spark, root))


def run_imbalance_report(spark, root):
    return imbalance_report(_rows(spark, root))


def run_explanation_report(spark, root):
    return explanation_report(_rows(spark, root), run_dir(spark, "explanation_report"))


def run_final_models(spark, root):
    return final_models(_rows(spark, root), run_dir(spark, "final_models"))


def run_external_validation(spark, root):
    return external_validation(_rows(spark, root), Tables(spark, root), run_dir(spark, "external_validation"))


def run_subgroup_report(spark, root):
    tables = Tables(spark, root)
    return subgroup_report(external_validation(study_rows(tables), tables, run_dir(spark, "subgroup_report")), tables)


def run_early_warning_replay(spark, root):
    return early_warning_replay(_rows(spark, root), Tables(spark, root), run_dir(spark, "early_warning_replay"))


def run_lead_time_report(spark, root):
    return lead_time_report(_rows(spark, root), Tables(spark, root), run_dir(spark, "lead_time_report"))
