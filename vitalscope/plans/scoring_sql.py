"""Reference SQL (DuckDB dialect) for the score-evaluation queries."""

from __future__ import annotations

SCORED_CTE = """
labelled AS (
  SELECT subject_id, hadm_id, min(y) AS y FROM (
    SELECT subject_id, hadm_id, 1 AS y FROM cohort_gold
    UNION ALL SELECT subject_id, hadm_id, 0 AS y FROM cohort_clean) u
  WHERE EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = u.subject_id AND a.hadm_id = u.hadm_id)
  GROUP BY subject_id, hadm_id HAVING min(y) = max(y)),
sc AS (
  SELECT subject_id, hadm_id,
         count(*) FILTER (WHERE itemid = 220045) AS hr_n,
         count(*) FILTER (WHERE itemid = 220045 AND valuenum > 100) AS hr_hi,
         count(*) FILTER (WHERE itemid = 220277 AND valuenum BETWEEN 1 AND 100) AS sp_n,
         count(*) FILTER (WHERE itemid = 220277 AND valuenum BETWEEN 1 AND 100 AND valuenum < 94) AS sp_lo
  FROM chartevents
  WHERE itemid IN (220045, 220277) AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND isfinite(valuenum)
  GROUP BY subject_id, hadm_id),
scored AS (
  SELECT l.subject_id, l.hadm_id, l.y,
         coalesce(CASE WHEN sc.hr_n > 0 THEN sc.hr_hi / sc.hr_n END, 0.0) AS p,
         coalesce(CASE WHEN sc.sp_n > 0 THEN sc.sp_lo / sc.sp_n END, 0.0) AS p2,
         l.subject_id % 5 AS fold
  FROM labelled l LEFT JOIN sc USING (subject_id, hadm_id))"""

CURVE_CTE = SCORED_CTE + """,
d AS (SELECT p, sum(y) AS pos, sum(1 - y) AS neg FROM scored GROUP BY p),
c AS (SELECT p, pos, neg, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp,
             sum(pos) OVER () AS npos, sum(neg) OVER () AS nneg FROM d)"""

AUROC_SQL = f"""WITH {SCORED_CTE},
r AS (SELECT y, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS rk FROM scored)
SELECT CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
            THEN (sum(rk) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS auroc,
       CAST(sum(y) AS BIGINT) AS n_pos, CAST(sum(1 - y) AS BIGINT) AS n_neg
FROM r"""

AVG_PRECISION_SQL = f"""WITH {CURVE_CTE}
SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS avg_precision FROM c"""

ROC_CURVE_SQL = f"""WITH {CURVE_CTE}
SELECT 'infinity'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT p, CASE WHEN nneg > 0 THEN fp / nneg END, CASE WHEN npos > 0 THEN tp / npos END FROM c"""

PR_CURVE_SQL = f"""WITH {CURVE_CTE}
SELECT p AS threshold, tp / (tp + fp) AS precision, CASE WHEN npos > 0 THEN tp / npos END AS recall FROM c
UNION ALL SELECT NULL, 1.0, 0.0"""

CUMULATIVE_CONFUSION_SQL = f"WITH {CURVE_CTE} SELECT p, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp FROM c"

MIDRANK_SQL = f"""WITH {SCORED_CTE}
SELECT subject_id, hadm_id, y, p,
       1 + (SELECT count(*) FROM scored b WHERE b.p < a.p)
         + ((SELECT count(*) FROM scored b WHERE b.p = a.p) - 1) / 2.0 AS rank
FROM scored a"""

CONFUSION_SQL = f"""WITH {SCORED_CTE}
SELECT count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
       count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp
FROM scored"""

THRESHOLD_METRICS_SQL = f"""WITH {SCORED_CTE},
k AS (SELECT count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
             count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp
      FROM scored),
m AS (SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS pr,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rc,
             CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0.0 END AS acc FROM k)
SELECT CAST(0.5 AS DOUBLE) AS threshold, pr AS precision, rc AS recall,
       CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1, acc AS accuracy FROM m"""

BEST_THRESHOLD_SQL = f"""WITH {CURVE_CTE},
m AS (SELECT p AS thr, coalesce(tp / (tp + fp), 0.0) AS prec, coalesce(CASE WHEN npos > 0 THEN tp / npos END, 0.0) AS rec,
             coalesce(CASE WHEN npos > 0 THEN tp / npos END, 0.0) - coalesce(CASE WHEN nneg > 0 THEN fp / nneg END, 0.0) AS youden
      FROM c),
f AS (SELECT *, CASE WHEN prec + rec <> 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1,
             CASE WHEN 4 * prec + rec <> 0 THEN 5 * prec * rec / (4 * prec + rec) ELSE 0.0 END AS f2 FROM m),
ch AS (SELECT
  (SELECT thr FROM f ORDER BY f1 DESC, thr ASC LIMIT 1) AS f1,
  (SELECT thr FROM f ORDER BY f2 DESC, thr ASC LIMIT 1) AS f2,
  (SELECT thr FROM f ORDER BY youden DESC, thr DESC LIMIT 1) AS youden,
  coalesce((SELECT thr FROM f WHERE rec >= 0.8 ORDER BY prec DESC, thr ASC LIMIT 1),
           (SELECT thr FROM f ORDER BY f1 DESC, thr ASC LIMIT 1)) AS target_recall),
u AS (UNPIVOT ch ON f1, f2, youden, target_recall INTO NAME method VALUE raw_threshold)
SELECT method, raw_threshold, least(greatest(raw_threshold, 0.1), 0.7) AS threshold FROM u"""

BRIER_SQL = f"WITH {SCORED_CTE} SELECT avg((p - y) * (p - y)) AS brier FROM scored"

CALIBRATION_CURVE_SQL = f"""WITH {SCORED_CTE},
b AS (SELECT *, CAST((p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT + (p > 0.5)::INT
                 + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT AS INTEGER) AS bin FROM scored)
SELECT bin, count(*) AS n, avg(p) AS mean_p, avg(y) AS observed FROM b GROUP BY bin"""

DECISION_CURVE_SQL = f"""WITH {SCORED_CTE},
g AS (SELECT range AS k, range / 100.0 AS t FROM range(1, 100)),
tot AS (SELECT count(*) AS n_all, avg(y) AS prev FROM scored)
SELECT g.t,
       (SELECT count(*) FILTER (WHERE y = 1) FROM scored WHERE p >= g.t) / tot.n_all
       - (SELECT count(*) FILTER (WHERE y = 0) FROM scored WHERE p >= g.t) / tot.n_all * g.t / (1 - g.t) AS net_benefit,
       tot.prev - (1 - tot.prev) * g.t / (1 - g.t) AS treat_all, CAST(0.0 AS DOUBLE) AS treat_none
FROM g, tot"""

SOFT_VOTE_SQL = f"WITH {SCORED_CTE} SELECT subject_id, hadm_id, y, (p + p2) / 2 AS vote FROM scored"

FOCAL_LOSS_SQL = f"""WITH {SCORED_CTE},
q AS (SELECT y, least(greatest(1 / (1 + exp(-10 * (p - 0.5))), 1e-15), 1 - 1e-15) AS q FROM scored),
t AS (SELECT CASE WHEN y = 1 THEN q ELSE 1 - q END AS qt, CASE WHEN y = 1 THEN 0.25 ELSE 0.75 END AS a_t FROM q)
SELECT avg(-a_t * pow(1 - qt, 2) * ln(qt)) AS focal_loss FROM t"""

FOCAL_GRAD_HESS_SQL = f"""WITH {SCORED_CTE},
q AS (SELECT subject_id, hadm_id, y, least(greatest(1 / (1 + exp(-10 * (p - 0.5))), 1e-15), 1 - 1e-15) AS q
      FROM scored),
t AS (SELECT *, CASE WHEN y = 1 THEN q ELSE 1 - q END AS qt, CASE WHEN y = 1 THEN 0.25 ELSE 0.75 END AS a_t,
             2 * y - 1 AS s FROM q),
u AS (SELECT *, a_t * s * pow(1 - qt, 2) AS u, -a_t * s * 2 * pow(1 - qt, 1) AS du,
             2 * qt * ln(qt) + qt - 1 AS v, 2 * ln(qt) + 3 AS dv FROM t)
SELECT subject_id, hadm_id, u * v AS grad, abs((du * v + u * dv) * s * q * (1 - q)) + 1e-15 AS hess FROM u"""

EXEMPLAR_CASES_SQL = f"""WITH {SCORED_CTE},
k AS (SELECT *, CASE WHEN p >= 0.5 AND y = 1 THEN 'TP' WHEN p >= 0.5 AND y = 0 THEN 'FP'
                     WHEN p < 0.5 AND y = 1 THEN 'FN' END AS kind FROM scored),
r AS (SELECT kind, subject_id, hadm_id, p,
             row_number() OVER (PARTITION BY kind ORDER BY CASE WHEN kind = 'FN' THEN p ELSE -p END,
                                subject_id, hadm_id) AS rn
      FROM k WHERE kind IS NOT NULL)
SELECT kind, subject_id, hadm_id, p FROM r WHERE rn = 1"""

_FOLD_CURVES = SCORED_CTE + """,
lg AS (SELECT 'p' AS model, fold, y, p AS s FROM scored UNION ALL SELECT 'p2', fold, y, p2 FROM scored),
d AS (SELECT model, fold, s, sum(y) AS pos, sum(1 - y) AS neg FROM lg GROUP BY model, fold, s),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model, fold ORDER BY s DESC) AS tp,
             sum(neg) OVER (PARTITION BY model, fold ORDER BY s DESC) AS fp,
             sum(pos) OVER (PARTITION BY model, fold) AS npos, sum(neg) OVER (PARTITION BY model, fold) AS nneg FROM d),
detail AS (
  SELECT model, 'auroc' AS metric, CAST(fold AS INTEGER) AS fold,
         CASE WHEN max(npos) > 0 AND max(nneg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(npos) * max(nneg)) END AS value
  FROM c GROUP BY model, fold
  UNION ALL
  SELECT model, 'avg_precision', CAST(fold AS INTEGER),
         CASE WHEN max(npos) > 0 THEN sum(pos * tp / (tp + fp)) / max(npos) END FROM c GROUP BY model, fold)"""

CV_DETAIL_LONG_SQL = f"WITH {_FOLD_CURVES} SELECT model, metric, fold, value FROM detail"

CV_SUMMARY_SQL = f"""WITH {_FOLD_CURVES}
SELECT model, metric, avg(value) AS mean, stddev_pop(value) AS std, count(value) AS n_folds
FROM detail GROUP BY model, metric"""

BLEND_WEIGHT_SEARCH_SQL = f"""WITH {SCORED_CTE},
w AS (SELECT range / 100.0 AS w FROM range(0, 101)),
b AS (SELECT w.w, s.y, w.w * s.p + (1 - w.w) * s.p2 AS blend FROM w, scored s),
d AS (SELECT w, blend, sum(y) AS pos, sum(1 - y) AS neg FROM b GROUP BY w, blend),
c AS (SELECT *, sum(pos) OVER (PARTITION BY w ORDER BY blend DESC) AS tp,
             sum(pos) OVER (PARTITION BY w) AS npos, sum(neg) OVER (PARTITION BY w) AS nneg FROM d),
a AS (SELECT w, CASE WHEN max(npos) > 0 AND max(nneg) > 0
                     THEN sum(neg * (tp - pos / 2.0)) / (max(npos) * max(nneg)) END AS auroc FROM c GROUP BY w)
SELECT w, auroc, coalesce(w = (SELECT min(w) FROM a WHERE auroc = (SELECT max(auroc) FROM a)), false) AS best
FROM a"""
