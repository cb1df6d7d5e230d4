"""Evaluation of bedside risk scores against the labelled cohort.

The labelled set is every admission listed as a case (y = 1) or a control
(y = 0) that exists in admissions; keys listed as both are dropped.  Two
simple bedside scores make the evaluation concrete and grow with the chart
table:

* ``p``  = share of the admission's finite heart-rate values above 100,
* ``p2`` = share of its finite SpO2 values in [1, 100] below 94.

All metrics run on the distributed rank core (``operators.rankstats``); only
one-row results go through an Arrow UDF for a tail probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.items import HEART_RATE_ITEM, SPO2_ITEM
from ..functions.pvalues import normal_two_sided_udf, student_t_two_sided_udf
from ..operators import rankstats as R
from ..operators.joins import semi_join
from ..sources.cohort import admission_keys
from ..sources.tables import KEY, Tables, is_finite

N_FOLDS = 5
TARGET_RECALL = 0.8
THRESHOLD_CLIP = (0.1, 0.7)
FOCAL_ALPHA = 0.25
FOCAL_GAMMA = 2.0
PROB_EPS = 1e-15


def labelled_keys(tables: Tables) -> DataFrame:
    """Case (y=1) and control (y=0) admission keys known to admissions, conflicts dropped."""
    gold = tables.cohort_list("gold").select(*KEY).withColumn("y", F.lit(1))
    clean = tables.cohort_list("clean").select(*KEY).withColumn("y", F.lit(0))
    both = gold.unionByName(clean).groupBy(*KEY).agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    resolved = both.filter(F.col("lo") == F.col("hi")).select(*KEY, F.col("lo").cast("int").alias("y"))
    return resolved.join(admission_keys(tables), KEY, "left_semi")


def bedside_scores(tables: Tables, keys: DataFrame) -> DataFrame:
    """Per admission of ``keys``: the two bedside scores (0 where no qualifying rows)."""
    v = F.col("valuenum")
    rows = (tables.chartevents.select(*KEY, "itemid", "valuenum")
            .filter(F.col("itemid").isin(HEART_RATE_ITEM, SPO2_ITEM) & is_finite("valuenum")))
    rows = semi_join(rows, keys, KEY)
    hr = F.col("itemid") == HEART_RATE_ITEM
    sp = (F.col("itemid") == SPO2_ITEM) & (v >= 1) & (v <= 100)
    agg = rows.groupBy(*KEY).agg(
        F.count_if(hr).alias("hr_n"), F.count_if(hr & (v > 100)).alias("hr_hi"),
        F.count_if(sp).alias("sp_n"), F.count_if(sp & (v < 94)).alias("sp_lo"))
    def share(k: str, n: str):
        return F.when(F.col(n) > 0, F.col(k) / F.col(n))

    return agg.select(*KEY, share("hr_hi", "hr_n").alias("p"), share("sp_lo", "sp_n").alias("p2"))


def scored_set(tables: Tables) -> DataFrame:
    """``(subject_id, hadm_id, y, p, p2, fold)`` for the labelled set."""
    keys = labelled_keys(tables)
    scores = bedside_scores(tables, keys)
    return (keys.join(scores, KEY, "left")
            .select(*KEY, "y",
                    F.coalesce("p", F.lit(0.0)).alias("p"),
                    F.coalesce("p2", F.lit(0.0)).alias("p2"),
                    F.pmod(F.col("subject_id"), F.lit(N_FOLDS)).alias("fold")))


# --- single-score metrics ----------------------------------------------------
def auroc(scored: DataFrame, score: str = "p") -> DataFrame:
    return R.auroc(R.ranked(scored, score, "y"))


def avg_precision(scored: DataFrame, score: str = "p") -> DataFrame:
    return R.avg_precision(R.ranked(scored, score, "y"))


def roc_curve(scored: DataFrame, score: str = "p") -> DataFrame:
    pts = R.curve_points(R.ranked(scored, score, "y"))
    start = scored.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts.select(F.col(score).alias("threshold"), "fpr", F.col("recall").alias("tpr")))


def pr_curve(scored: DataFrame, score: str = "p") -> DataFrame:
    pts = R.curve_points(R.ranked(scored, score, "y"))
    end = scored.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.select(F.col(score).alias("threshold"), "precision", "recall").unionByName(end)


def cumulative_confusion(scored: DataFrame, score: str = "p") -> DataFrame:
    cum = R.ranked(scored, score, "y")
    return cum.select(F.col(score).alias("p"), F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))


def midrank(scored: DataFrame, score: str = "p") -> DataFrame:
    ranks = R.midranks(scored, score)
    return scored.join(ranks, score, "inner").select(*KEY, "y", F.col(score).alias("p"), "rank")


def confusion(scored: DataFrame, t: float = 0.5, score: str = "p") -> DataFrame:
    pred = F.col(score) >= F.lit(t)
    pos = F.col("y") == 1
    return scored.agg(
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(pred & pos).alias("tp"))


def _zero_div(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def threshold_metrics(scored: DataFrame, t: float = 0.5, score: str = "p") -> DataFrame:
    c = confusion(scored, t, score)
    tp, fp, fn, tn = (F.col(k) for k in ("tp", "fp", "fn", "tn"))
    prec = _zero_div(tp, tp + fp)
    rec = _zero_div(tp, tp + fn)
    return c.select(
        F.lit(float(t)).alias("threshold"), prec.alias("precision"), rec.alias("recall"),
        _zero_div(2 * prec * rec, prec + rec).alias("f1"),
        _zero_div(tp + tn, tp + tn + fp + fn).alias("accuracy"))


def _curve_with_fbeta(scored: DataFrame, score: str) -> DataFrame:
    pts = R.curve_points(R.ranked(scored, score, "y"))
    prec = F.coalesce(F.col("precision"), F.lit(0.0))
    rec = F.coalesce(F.col("recall"), F.lit(0.0))
    return pts.select(
        F.col(score).alias("thr"), prec.alias("prec"), rec.alias("rec"),
        (rec - F.coalesce(F.col("fpr"), F.lit(0.0))).alias("youden"),
        R.f_beta(prec, rec, 1.0).alias("f1"), R.f_beta(prec, rec, 2.0).alias("f2"),
        R.f_beta(prec, rec, 3.0).alias("f3"))


def _choices(curve: DataFrame, target_recall: float) -> DataFrame:
    """One row with the raw threshold of every rule."""
    def lowest_best(m: str):
        return F.max_by("thr", F.struct(F.col(m), -F.col("thr")))

    eligible = F.col("rec") >= F.lit(target_recall)
    return curve.agg(
        lowest_best("f1").alias("f1"),
        lowest_best("f2").alias("f2"),
        F.max_by("thr", F.struct(F.col("youden"), F.col("thr"))).alias("youden"),
        F.max_by(F.when(eligible, F.col("thr")),
                 F.when(eligible, F.struct(F.col("prec"), -F.col("thr")))).alias("_tr"),
    ).withColumn("target_recall", F.coalesce("_tr", "f1")).drop("_tr")


def best_threshold(scored: DataFrame, score: str = "p", target_recall: float = TARGET_RECALL) -> DataFrame:
    ch = _choices(_curve_with_fbeta(scored, score), target_recall)
    lo, hi = THRESHOLD_CLIP
    methods = ["f1", "f2", "youden", "target_recall"]
    stacked = ch.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(m).alias("raw_threshold")) for m in methods])).alias("s"))
    raw = F.col("s.raw_threshold")
    return stacked.select(F.col("s.method").alias("method"), raw.alias("raw_threshold"),
                          F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(lo)), F.lit(hi))).alias("threshold"))


def brier(scored: DataFrame, score: str = "p") -> DataFrame:
    return scored.agg(F.avg(F.pow(F.col(score) - F.col("y"), 2)).alias("brier"))


def calibration_bin(score: str = "p", n_bins: int = 10):
    """Right-closed equal bins on [0, 1]; 0 falls in the first bin."""
    edges = [F.when(F.col(score) > F.lit(k / n_bins), 1).otherwise(0) for k in range(1, n_bins)]
    total = edges[0]
    for e in edges[1:]:
        total = total + e
    return total.cast("int")


def calibration_curve(scored: DataFrame, score: str = "p", n_bins: int = 10) -> DataFrame:
    return (scored.groupBy(calibration_bin(score, n_bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_p"), F.avg("y").alias("observed")))


def decision_curve(scored: DataFrame, score: str = "p") -> DataFrame:
    """Net benefit for thresholds 0.01..0.99 from 100 score buckets (no row blow-up)."""
    s = F.col(score)
    b0 = F.floor(s * 100).cast("int")
    bucket = (b0 + F.when(s >= (b0 + 1) / F.lit(100.0), 1).otherwise(0)
              - F.when(s < b0 / F.lit(100.0), 1).otherwise(0))
    per = scored.groupBy(F.least(F.greatest(bucket, F.lit(0)), F.lit(99)).alias("b")).agg(
        F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    totals = scored.agg(F.count(F.lit(1)).alias("N"), F.avg("y").alias("prev"))
    grid = scored.sparkSession.range(1, 100).select(F.col("id").cast("int").alias("k"))
    acc = (grid.join(per, F.col("b") >= F.col("k"), "left")
           .groupBy("k").agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"),
                             F.coalesce(F.sum("neg"), F.lit(0)).alias("fp")))
    t = F.col("k") / F.lit(100.0)
    odds = t / (1 - t)
    return acc.crossJoin(F.broadcast(totals)).select(
        t.alias("t"),
        (F.try_divide("tp", "N") - F.try_divide("fp", "N") * odds).alias("net_benefit"),
        (F.col("prev") - (1 - F.col("prev")) * odds).alias("treat_all"),
        F.lit(0.0).alias("treat_none"))


def _structural_components(scored: DataFrame, score: str) -> DataFrame:
    """Per row: V10 (positives) or V01 (negatives) of the DeLong method for one score."""
    cum = R.ranked(scored, score, "y")
    # cum_* counts rows with score >= s, so "strictly above" = cum - at.
    v10 = F.try_divide(F.col("total_neg") - F.col("cum_neg") + F.col("neg") / 2.0, F.col("total_neg"))
    v01 = F.try_divide(F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0, F.col("total_pos"))
    comp = cum.select(score, v10.alias(f"v10_{score}"), v01.alias(f"v01_{score}"))
    return comp


def delong(scored: DataFrame, s1: str = "p", s2: str = "p2") -> DataFrame:
    rows = scored.select(*KEY, "y", s1, s2)
    rows = rows.join(_structural_components(scored, s1), s1, "inner").join(
        _structural_components(scored, s2), s2, "inner")
    pos = F.col("y") == 1
    neg = F.col("y") == 0
    def pv(c: str):
        return F.when(pos, F.col(c))

    def nv(c: str):
        return F.when(neg, F.col(c))

    agg = rows.agg(
        F.avg(pv(f"v10_{s1}")).alias("auc1"), F.avg(pv(f"v10_{s2}")).alias("auc2"),
        F.count_if(pos).alias("n_pos"), F.count_if(neg).alias("n_neg"),
        F.var_samp(pv(f"v10_{s1}")).alias("s10_11"), F.var_samp(pv(f"v10_{s2}")).alias("s10_22"),
        F.covar_samp(pv(f"v10_{s1}"), pv(f"v10_{s2}")).alias("s10_12"),
        F.var_samp(nv(f"v01_{s1}")).alias("s01_11"), F.var_samp(nv(f"v01_{s2}")).alias("s01_22"),
        F.covar_samp(nv(f"v01_{s1}"), nv(f"v01_{s2}")).alias("s01_12"))
    var1 = F.try_divide("s10_11", "n_pos") + F.try_divide("s01_11", "n_neg")
    var2 = F.try_divide("s10_22", "n_pos") + F.try_divide("s01_22", "n_neg")
    cov = F.try_divide("s10_12", "n_pos") + F.try_divide("s01_12", "n_neg")
    out = agg.select("auc1", "auc2", var1.alias("var1"), var2.alias("var2"), cov.alias("cov12"))
    v = F.col("var1") + F.col("var2") - 2 * F.col("cov12")
    out = out.withColumn("z", F.when(v > 0, (F.col("auc1") - F.col("auc2")) / F.sqrt(v)))
    return out.withColumn("p_value", normal_two_sided_udf(F.col("z")))


# --- per-fold metrics --------------------------------------------------------
def long_scores(scored: DataFrame, models=("p", "p2")) -> DataFrame:
    """Unpivot the score columns into ``(model, score)`` rows."""
    return scored.unpivot([*KEY, "y", "fold"], list(models), "model", "score")


def cv_detail_long(scored: DataFrame, models=("p", "p2")) -> DataFrame:
    long = long_scores(scored, models)
    cum = R.ranked(long, "score", "y", ["model", "fold"])
    a = R.auroc(cum, ["model", "fold"]).select("model", "fold", F.lit("auroc").alias("metric"),
                                               F.col("auroc").alias("value"))
    p = R.avg_precision(cum, ["model", "fold"]).select("model", "fold", F.lit("avg_precision").alias("metric"),
                                                       F.col("avg_precision").alias("value"))
    return a.unionByName(p).select("model", "metric", F.col("fold").cast("int").alias("fold"), "value")


def cv_summary(detail: DataFrame) -> DataFrame:
    return detail.groupBy("model", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.count("value").alias("n_folds"))


def paired_ttest(detail: DataFrame, a: str = "p", b: str = "p2", metric: str = "auroc") -> DataFrame:
    per_fold = (detail.filter(F.col("metric") == metric)
                .groupBy("fold").pivot("model", [a, b]).agg(F.first("value"))
                .filter(F.col(a).isNotNull() & F.col(b).isNotNull())
                .select((F.col(a) - F.col(b)).alias("d")))
    s = per_fold.agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_diff"), F.stddev_samp("d").alias("sd"))
    t = F.when((F.col("n") >= 2) & (F.col("sd") > 0), F.col("mean_diff") / (F.col("sd") / F.sqrt("n")))
    s = s.withColumn("t", t)
    return s.select("n", "mean_diff", "t",
                    student_t_two_sided_udf(F.col("t"), (F.col("n") - 1).cast("double")).alias("p_value"))


def soft_vote(scored: DataFrame, a: str = "p", b: str = "p2") -> DataFrame:
    return scored.select(*KEY, "y", ((F.col(a) + F.col(b)) / 2).alias("vote"))


def blend_weight_search(scored: DataFrame, a: str = "p", b: str = "p2", steps: int = 100) -> DataFrame:
    """AUROC of w*a + (1-w)*b for w on a grid; each row is expanded once per weight
    and immediately reduced to distinct (w, blend) counts."""
    expanded = (scored.select("y", a, b, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_k"))
                .withColumn("w", F.col("_k") / F.lit(float(steps))))
    blended = expanded.select("w", "y", (F.col("w") * F.col(a) + (1 - F.col("w")) * F.col(b)).alias("blend"))
    res = R.auroc(R.ranked(blended, "blend", "y", ["w"]), ["w"]).select("w", "auroc")
    best = res.agg(F.max("auroc").alias("_m"))
    first_best = res.join(F.broadcast(best), F.col("auroc") == F.col("_m")).agg(F.min("w").alias("_bw"))
    return (res.crossJoin(F.broadcast(first_best))
            .select("w", "auroc", F.coalesce(F.col("w") == F.col("_bw"), F.lit(False)).alias("best")))


# --- focal loss --------------------------------------------------------------
def _focal_parts(score: str = "p"):
    z = 10.0 * (F.col(score) - 0.5)
    q = F.least(F.greatest(1.0 / (1.0 + F.exp(-z)), F.lit(PROB_EPS)), F.lit(1.0 - PROB_EPS))
    y1 = F.col("y") == 1
    qt = F.when(y1, q).otherwise(1.0 - q)
    at = F.when(y1, F.lit(FOCAL_ALPHA)).otherwise(F.lit(1.0 - FOCAL_ALPHA))
    return q, qt, at


def focal_loss(scored: DataFrame, score: str = "p") -> DataFrame:
    _, qt, at = _focal_parts(score)
    loss = -at * F.pow(1.0 - qt, FOCAL_GAMMA) * F.log(qt)
    return scored.agg(F.avg(loss).alias("focal_loss"))


def focal_grad_hess(scored: DataFrame, score: str = "p") -> DataFrame:
    q, qt, at = _focal_parts(score)
    g = FOCAL_GAMMA
    s = 2 * F.col("y") - 1
    staged = scored.select(*KEY, q.alias("q"), qt.alias("qt"), at.alias("at"), s.alias("s"))
    qc, qtc, atc, sc = F.col("q"), F.col("qt"), F.col("at"), F.col("s")
    u = atc * sc * F.pow(1.0 - qtc, g)
    du = -atc * sc * g * F.pow(1.0 - qtc, g - 1)
    v = g * qtc * F.log(qtc) + qtc - 1
    dv = g * F.log(qtc) + g + 1
    return staged.select(*KEY, (u * v).alias("grad"),
                         (F.abs((du * v + u * dv) * sc * qc * (1.0 - qc)) + 1e-15).alias("hess"))


def exemplar_cases(scored: DataFrame, t: float = 0.5, score: str = "p") -> DataFrame:
    pred = F.col(score) >= F.lit(t)
    kind = (F.when(pred & (F.col("y") == 1), "TP").when(pred & (F.col("y") == 0), "FP")
            .when(~pred & (F.col("y") == 1), "FN"))
    # Highest score for TP/FP, lowest for FN; ties to the smallest key.
    order = F.when(F.col("kind") == "FN", F.col(score)).otherwise(-F.col(score))
    tagged = scored.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    best = tagged.groupBy("kind").agg(F.min_by(F.struct(*KEY, F.col(score).alias("p")),
                                               F.struct(order, *[F.col(k) for k in KEY])).alias("r"))
    return best.select("kind", "r.subject_id", "r.hadm_id", "r.p")


def search_scores(scored: DataFrame, score: str = "p", target_recall: float = TARGET_RECALL) -> DataFrame:
    curve = _curve_with_fbeta(scored, score)
    ch = _choices(curve, target_recall).select(F.col("target_recall").alias("_tr"))
    at_tr = curve.join(F.broadcast(ch), F.col("thr") == F.col("_tr")).agg(
        F.first(F.col("rec") + 0.5 * F.col("prec")).alias("recall_score"))
    maxes = curve.agg(F.max("f1").alias("max_f1"), F.max("f2").alias("max_f2"), F.max("f3").alias("max_f3"))
    q = F.least(F.greatest(F.col(score), F.lit(PROB_EPS)), F.lit(1.0 - PROB_EPS))
    ll = scored.agg(
        F.avg(F.col("y") * F.log(q) + (1 - F.col("y")) * F.log(1 - q)).alias("neg_logloss"),
        _zero_div(F.count_if((F.col(score) >= 0.3) & (F.col("y") == 1)), F.count_if(F.col("y") == 1))
        .alias("recall_at_03"))
    ap = avg_precision(scored, score).select(F.col("avg_precision").alias("ap"))
    au = auroc(scored, score).select("auroc")
    return (ap.crossJoin(au).crossJoin(ll).crossJoin(at_tr).crossJoin(maxes)
            .select("ap", "auroc", "neg_logloss", "recall_score", "recall_at_03", "max_f1", "max_f2", "max_f3"))


# --- (spark, folder) entry points --------------------------------------------
def _scored(spark: SparkSession, root: str) -> DataFrame:
    return scored_set(Tables(spark, root))


def run_auroc(spark, root):
    return auroc(_scored(spark, root))


def run_avg_precision(spark, root):
    return avg_precision(_scored(spark, root))


def run_roc_curve(spark, root):
    return roc_curve(_scored(spark, root))


def run_pr_curve(spark, root):
    return pr_curve(_scored(spark, root))


def run_cumulative_confusion(spark, root):
    return cumulative_confusion(_scored(spark, root))


def run_midrank(spark, root):
    return midrank(_scored(spark, root))


def run_confusion(spark, root):
    return confusion(_scored(spark, root))


def run_threshold_metrics(spark, root):
    return threshold_metrics(_scored(spark, root))


def run_best_threshold(spark, root):
    return best_threshold(_scored(spark, root))


def run_brier(spark, root):
    return brier(_scored(spark, root))


def run_calibration_curve(spark, root):
    return calibration_curve(_scored(spark, root))


def run_decision_curve(spark, root):
    return decision_curve(_scored(spark, root))


def run_delong(spark, root):
    return delong(_scored(spark, root))


def run_cv_detail_long(spark, root):
    return cv_detail_long(_scored(spark, root))


def run_cv_summary(spark, root):
    return cv_summary(cv_detail_long(_scored(spark, root)))


def run_paired_ttest(spark, root):
    return paired_ttest(cv_detail_long(_scored(spark, root)))


def run_soft_vote(spark, root):
    return soft_vote(_scored(spark, root))


def run_blend_weight_search(spark, root):
    return blend_weight_search(_scored(spark, root))


def run_focal_loss(spark, root):
    return focal_loss(_scored(spark, root))


def run_focal_grad_hess(spark, root):
    return focal_grad_hess(_scored(spark, root))


def run_exemplar_cases(spark, root):
    return exemplar_cases(_scored(spark, root))


def run_search_scores(spark, root):
    return search_scores(_scored(spark, root))
