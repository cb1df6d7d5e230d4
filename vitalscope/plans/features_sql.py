"""Reference SQL (DuckDB dialect) for the feature and missing-data queries."""

from __future__ import annotations

from ..functions.items import SERIES_VARIABLES, VARIABLES
from .extraction_sql import COHORT_CTE, LOOKBACK_CTE

_PIVOT = ",\n         ".join(f"avg(valuenum) FILTER (WHERE var_name = '{v}') AS \"{v}\"" for v in VARIABLES)
_SERIES = ", ".join(f'"{v}"' for v in SERIES_VARIABLES)
_VARS = ", ".join(f'"{v}"' for v in VARIABLES)

WIDE_CTE = LOOKBACK_CTE + f""",
wide0 AS (
  SELECT CAST(subject_id AS VARCHAR) || '_' || CAST(hadm_id AS VARCHAR) AS patient_key,
         subject_id, hadm_id, reference_time, label, minutes_before_ref,
         {_PIVOT}
  FROM lookback GROUP BY subject_id, hadm_id, reference_time, label, minutes_before_ref),
wide1 AS (
  SELECT *, "DBP" + ("SBP" - "DBP") / 3 AS "MAP", "SBP" - "DBP" AS "PP",
         "HR" / nullif("SBP", 0) AS "SHOCK_INDEX",
         CASE WHEN "FiO2" > 1 THEN "FiO2" / 100 ELSE "FiO2" END AS fio2c,
         CASE WHEN "SpO2" > 1 THEN "SpO2" / 100 ELSE "SpO2" END AS spo2c FROM wide0),
wide AS (
  SELECT patient_key, subject_id, hadm_id, reference_time, label, minutes_before_ref,
         "HR", "RR", spo2c AS "SpO2", "SBP", "DBP", fio2c AS "FiO2", "pH", "PaO2", "PaCO2", "HCO3",
         "MAP", "PP", "SHOCK_INDEX", "HR" / nullif("MAP", 0) AS "MSI",
         "PaO2" / nullif(fio2c, 0) AS "PF_RATIO",
         fio2c * 713 - "PaCO2" / 0.8 - "PaO2" AS "AA_GRADIENT",
         (spo2c / nullif(fio2c, 0)) / nullif("RR", 0) AS "ROX",
         "RR" / nullif(spo2c, 0) * 100 AS "RDI"
  FROM wide1)"""

SERIES_CTE = WIDE_CTE + f""",
pts AS (SELECT subject_id, hadm_id, var_name, minutes_before_ref, x
        FROM (UNPIVOT (SELECT subject_id, hadm_id, minutes_before_ref, {_SERIES} FROM wide)
              ON {_SERIES} INTO NAME var_name VALUE x)),
mom AS (SELECT *, avg(x) OVER w AS mu, count(*) OVER w AS n, min(x) OVER w AS mn, max(x) OVER w AS mx,
               row_number() OVER (PARTITION BY subject_id, hadm_id, var_name ORDER BY minutes_before_ref DESC) AS i
        FROM pts WINDOW w AS (PARTITION BY subject_id, hadm_id, var_name)),
stats AS (
  SELECT subject_id, hadm_id, var_name, max(n) AS n,
         CASE WHEN min(mn) <> max(mx) THEN avg(pow(x - mu, 3)) / pow(avg(pow(x - mu, 2)), 1.5) END AS skew,
         CASE WHEN min(mn) <> max(mx) THEN avg(pow(x - mu, 4)) / pow(avg(pow(x - mu, 2)), 2) - 3 END AS kurt
  FROM mom GROUP BY subject_id, hadm_id, var_name HAVING count(*) >= 3)"""

WIDE_DERIVED_SQL = f"WITH {WIDE_CTE} SELECT * FROM wide"

TS_SKEW_SQL = f"WITH {SERIES_CTE} SELECT subject_id, hadm_id, var_name, n, skew FROM stats"

TS_KURT_SQL = f"WITH {SERIES_CTE} SELECT subject_id, hadm_id, var_name, n, kurt FROM stats"

TS_RMSSD_SQL = f"""WITH {SERIES_CTE},
d AS (SELECT subject_id, hadm_id, var_name, n,
             x - lag(x) OVER (PARTITION BY subject_id, hadm_id, var_name ORDER BY i) AS dx FROM mom)
SELECT subject_id, hadm_id, var_name, max(n) AS n, sqrt(avg(dx * dx)) AS rmssd
FROM d GROUP BY subject_id, hadm_id, var_name HAVING max(n) >= 3"""

TS_MAD_SQL = f"""WITH {SERIES_CTE},
med AS (SELECT subject_id, hadm_id, var_name, median(x) AS m FROM pts GROUP BY ALL)
SELECT p.subject_id, p.hadm_id, p.var_name, count(*) AS n, median(abs(p.x - med.m)) AS mad
FROM pts p JOIN med USING (subject_id, hadm_id, var_name)
GROUP BY p.subject_id, p.hadm_id, p.var_name HAVING count(*) >= 3"""

TS_TREND_TAU_SQL = f"""WITH {SERIES_CTE},
pairs AS (SELECT a.subject_id, a.hadm_id, a.var_name, a.n,
                 sum(sign(b.x - a.x)) AS s, sum(CASE WHEN a.x = b.x THEN 1 ELSE 0 END) AS ties
          FROM mom a JOIN mom b ON a.subject_id = b.subject_id AND a.hadm_id = b.hadm_id
           AND a.var_name = b.var_name AND a.i < b.i
          WHERE a.n >= 3 GROUP BY a.subject_id, a.hadm_id, a.var_name, a.n)
SELECT subject_id, hadm_id, var_name, n,
       CASE WHEN n * (n - 1) / 2 - ties > 0
            THEN s / sqrt((n * (n - 1) / 2) * (n * (n - 1) / 2 - ties)) ELSE 0.0 END AS trend_tau
FROM pairs"""

SUCCESSIVE_DIFF_SQL = f"""WITH {SERIES_CTE},
d AS (SELECT subject_id, hadm_id, var_name, CAST(i - 1 AS INTEGER) AS i, minutes_before_ref AS minutes,
             x - lag(x) OVER (PARTITION BY subject_id, hadm_id, var_name ORDER BY i) AS diff FROM mom)
SELECT * FROM d WHERE diff IS NOT NULL"""

BINNED_STATS_SQL = f"""WITH {LOOKBACK_CTE}
SELECT subject_id, hadm_id, var_name, CAST(least(floor((180 - minutes_before_ref) / 30), 5) AS INTEGER) AS bin,
       avg(valuenum) AS mean_value, min(valuenum) AS min_value, max(valuenum) AS max_value
FROM lookback GROUP BY ALL"""

MATRIX_CTE = LOOKBACK_CTE + f""",
means AS (SELECT subject_id, hadm_id,
                 {_PIVOT}
          FROM lookback GROUP BY subject_id, hadm_id),
matrix AS (SELECT c.subject_id, c.hadm_id, c.label, {", ".join(f'm."{v}"' for v in VARIABLES)}
           FROM cohort c LEFT JOIN means m USING (subject_id, hadm_id))"""

_NULLS = " + ".join(f'CAST("{v}" IS NULL AS INTEGER)' for v in VARIABLES)

FEATURE_TABLE_PROFILE_SQL = f"""WITH {MATRIX_CTE}
SELECT count(*) AS n_rows, {len(VARIABLES)} AS n_features,
       count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
       count(*) FILTER (WHERE label = -1) AS n_weak, CAST(coalesce(sum({_NULLS}), 0) AS BIGINT) AS missing_cells
FROM matrix"""

ROW_MISSING_RATE_SQL = f"""WITH {MATRIX_CTE}
SELECT subject_id, hadm_id, ({_NULLS}) / {float(len(VARIABLES))} AS missing_rate FROM matrix"""

RATES_CTE = MATRIX_CTE + f""",
g AS (SELECT *, CASE WHEN label = 1 THEN 'experimental' ELSE 'control' END AS grp FROM matrix),
scoped AS (SELECT 'all' AS scope, * FROM g UNION ALL SELECT grp, * FROM g),
nulls AS (UNPIVOT (SELECT scope, {", ".join(f'CAST("{v}" IS NULL AS INTEGER) AS "{v}"' for v in VARIABLES)}
                   FROM scoped)
          ON {_VARS} INTO NAME feature VALUE is_null),
rates AS (SELECT scope, feature, 100.0 * sum(is_null) / count(*) AS missing_pct, count(*) AS rows
          FROM nulls GROUP BY scope, feature),
summary AS (SELECT scope, feature, missing_pct,
                   CAST(row_number() OVER (PARTITION BY scope ORDER BY missing_pct DESC, feature) AS INTEGER) AS rank
            FROM rates)"""

MISSING_SUMMARY_SQL = f"WITH {RATES_CTE} SELECT * FROM summary"

MISSING_SUMMARY_OVERALL_SQL = f"""WITH {RATES_CTE}
SELECT scope, avg(missing_pct) AS mean_pct, min(missing_pct) AS min_pct, max(missing_pct) AS max_pct
FROM summary GROUP BY scope"""

TOPK_MISSING_SQL = f"WITH {RATES_CTE} SELECT * FROM summary WHERE scope IN ('experimental', 'control') AND rank <= 5"

MISSING_EXCEEDING_SQL = f"""WITH {RATES_CTE}
SELECT scope AS "group", feature, missing_pct,
       CAST(CASE WHEN scope = 'control' THEN 50.0 ELSE 85.0 END AS DOUBLE) AS threshold, rows AS group_size
FROM rates WHERE scope <> 'all' AND missing_pct > CASE WHEN scope = 'control' THEN 50.0 ELSE 85.0 END"""

REMOVAL_PRIORITY_SQL = f"""WITH {RATES_CTE},
ex AS (SELECT feature, missing_pct - 50.0 AS excess FROM rates WHERE scope = 'control' AND missing_pct > 50.0),
cn AS (UNPIVOT (SELECT subject_id, hadm_id,
                       {", ".join(f'CAST("{v}" IS NULL AS INTEGER) AS "{v}"' for v in VARIABLES)}
                FROM matrix WHERE label <> 1)
       ON {_VARS} INTO NAME feature VALUE is_null)
SELECT cn.subject_id, cn.hadm_id, coalesce(sum(CASE WHEN cn.is_null = 1 THEN ex.excess END), 0.0) AS score
FROM cn LEFT JOIN ex USING (feature) GROUP BY cn.subject_id, cn.hadm_id"""

SIMPLE_IMPUTE_SCALE_SQL = f"""WITH {MATRIX_CTE},
lm AS (SELECT *, subject_id % 5 AS fold FROM matrix WHERE label <> -1),
lg AS ({" UNION ALL ".join(f"SELECT subject_id, hadm_id, fold, '{v}' AS feature, \"{v}\" AS value FROM lm" for v in VARIABLES)}),
f AS (SELECT range AS held FROM range(0, 5)),
st AS (SELECT f.held, lg.feature, avg(lg.value) AS mu, stddev_pop(lg.value) AS sd
       FROM f JOIN lg ON lg.fold <> f.held GROUP BY f.held, lg.feature)
SELECT lg.subject_id, lg.hadm_id, lg.fold, lg.feature,
       CASE WHEN st.mu IS NULL THEN NULL WHEN st.sd = 0 THEN 0.0
            ELSE (coalesce(lg.value, st.mu) - st.mu) / st.sd END AS value
FROM lg LEFT JOIN st ON st.held = lg.fold AND st.feature = lg.feature"""

OOF_JOIN_SQL_TEMPLATE = """WITH {scored}, {matrix}
SELECT s.subject_id, s.hadm_id, s.y, s.fold, s.p, {cols}
FROM scored s JOIN matrix m USING (subject_id, hadm_id)"""

# Regularity score: templates of length 2 and 3 of the standardised series;
# phi(m) counts templates within 0.2 of every other template in at least one
# coordinate, over K^2.  Zero below ten points or for a constant series.
TS_SAMPEN_SQL = f"""WITH {SERIES_CTE},
ser AS (SELECT subject_id, hadm_id, var_name, max(n) AS n, min(mn) = max(mx) AS flat
        FROM mom GROUP BY subject_id, hadm_id, var_name HAVING count(*) >= 3),
zz AS (SELECT subject_id, hadm_id, var_name, n, i, (x - mu) / stddev_pop(x) OVER w AS z
       FROM mom WHERE n >= 10 AND mn <> mx WINDOW w AS (PARTITION BY subject_id, hadm_id, var_name)),
tz AS (SELECT *, lead(z, 1) OVER o AS z1, lead(z, 2) OVER o AS z2
       FROM zz WINDOW o AS (PARTITION BY subject_id, hadm_id, var_name ORDER BY i)),
pr AS (
  SELECT a.subject_id, a.hadm_id, a.var_name, a.n, a.i,
         bool_and(abs(a.z - b.z) <= 0.2 OR abs(a.z1 - b.z1) <= 0.2)
           FILTER (WHERE a.i <= a.n - 1 AND b.i <= b.n - 1) AS ok2,
         bool_and(abs(a.z - b.z) <= 0.2 OR abs(a.z1 - b.z1) <= 0.2 OR abs(a.z2 - b.z2) <= 0.2)
           FILTER (WHERE a.i <= a.n - 2 AND b.i <= b.n - 2) AS ok3
  FROM tz a JOIN tz b USING (subject_id, hadm_id, var_name)
  GROUP BY a.subject_id, a.hadm_id, a.var_name, a.n, a.i),
ph AS (
  SELECT subject_id, hadm_id, var_name,
         count(*) FILTER (WHERE ok2) / pow(max(n) - 1, 2) AS phi2,
         count(*) FILTER (WHERE ok3) / pow(max(n) - 2, 2) AS phi3
  FROM pr GROUP BY subject_id, hadm_id, var_name)
SELECT s.subject_id, s.hadm_id, s.var_name, s.n,
       CASE WHEN s.n < 10 OR s.flat OR ph.phi2 = 0 OR ph.phi3 = 0 THEN 0.0
            ELSE -ln(ph.phi3 / ph.phi2) END AS sampen
FROM ser s LEFT JOIN ph USING (subject_id, hadm_id, var_name)"""

# Cumulative lookback windows: 'all' keeps the whole three hours, 'wN' the rows
# charted at most N minutes before the reference time; each point joins every
# window that contains it, then the moments are taken per window and series.
TS_WINDOWS_SQL = f"""WITH {SERIES_CTE},
wins AS (SELECT * FROM (VALUES ('all', NULL), ('w30', 30), ('w60', 60), ('w120', 120)) t(win, lim)),
wp AS (SELECT p.subject_id, p.hadm_id, w.win, p.var_name, p.minutes_before_ref, p.x
       FROM pts p JOIN wins w ON w.lim IS NULL OR p.minutes_before_ref <= w.lim),
wm AS (SELECT *, avg(x) OVER g AS mu, count(*) OVER g AS n, median(x) OVER g AS med,
              x - lag(x) OVER (PARTITION BY subject_id, hadm_id, win, var_name
                               ORDER BY minutes_before_ref DESC) AS dx
       FROM wp WINDOW g AS (PARTITION BY subject_id, hadm_id, win, var_name))
SELECT subject_id, hadm_id, win AS "window", var_name, max(n) AS n,
       CASE WHEN min(x) <> max(x) THEN avg(pow(x - mu, 3)) / pow(avg(pow(x - mu, 2)), 1.5) END AS skew,
       CASE WHEN min(x) <> max(x) THEN avg(pow(x - mu, 4)) / pow(avg(pow(x - mu, 2)), 2) - 3 END AS kurt,
       sqrt(avg(dx * dx)) AS rmssd,
       median(abs(x - med)) AS mad
FROM wm GROUP BY subject_id, hadm_id, win, var_name HAVING count(*) >= 3"""

# Greedy control removal as a recursive query: each step carries the remaining
# controls, scores them against the features over 50 % missing among them, and
# drops the min(100, controls - 100) highest scores (smaller keys first on ties);
# the state of the last step is what remains.
_FLAGS = ", ".join(f'CAST("{v}" IS NULL AS INTEGER) AS "n_{v}"' for v in VARIABLES)
_FLAG_COLS = ", ".join(f'"n_{v}"' for v in VARIABLES)
_PCTS = ", ".join(f'100.0 * avg("n_{v}") OVER () AS "p_{v}"' for v in VARIABLES)
_SCORE = " + ".join(f'CASE WHEN "p_{v}" > 50.0 THEN "n_{v}" * ("p_{v}" - 50.0) ELSE 0.0 END' for v in VARIABLES)
_ANY_EXCESS = " OR ".join(f'"p_{v}" > 50.0' for v in VARIABLES)

GREEDY_CTE = MATRIX_CTE + f""",
steps(it, subject_id, hadm_id, {_FLAG_COLS}) AS (
  SELECT 0, subject_id, hadm_id, {_FLAGS} FROM matrix WHERE label <> 1
  UNION ALL
  SELECT it + 1, subject_id, hadm_id, {_FLAG_COLS}
  FROM (SELECT *, row_number() OVER (ORDER BY score DESC, subject_id, hadm_id) AS r
        FROM (SELECT *, {_SCORE} AS score, count(*) OVER () AS nc,
                     bool_or({_ANY_EXCESS}) OVER () AS excess
              FROM (SELECT *, {_PCTS} FROM steps)))
  WHERE excess AND nc > 100 AND r > least(100, nc - 100)),
last_step AS (SELECT subject_id, hadm_id FROM steps WHERE it = (SELECT max(it) FROM steps)),
after AS (SELECT * FROM matrix WHERE label = 1
          UNION ALL
          SELECT m.* FROM matrix m JOIN last_step USING (subject_id, hadm_id) WHERE m.label <> 1)"""

GREEDY_REMOVAL_SQL = f"WITH RECURSIVE {GREEDY_CTE} SELECT * FROM after"

USABLE_CTE = GREEDY_CTE + f""",
ag AS (SELECT CASE WHEN label = 1 THEN 'experimental' ELSE 'control' END AS grp, * FROM after),
an AS (UNPIVOT (SELECT grp, {", ".join(f'CAST("{v}" IS NULL AS INTEGER) AS "{v}"' for v in VARIABLES)} FROM ag)
       ON {_VARS} INTO NAME feature VALUE is_null),
ar AS (SELECT grp, feature, 100.0 * sum(is_null) / count(*) AS pct FROM an GROUP BY grp, feature),
feats AS (SELECT unnest([{", ".join(f"'{v}'" for v in VARIABLES)}]) AS feature),
usable AS (
  SELECT f.feature, c.pct AS control_pct, e.pct AS experimental_pct,
         coalesce(c.pct <= 50.0, true) AND coalesce(e.pct <= 85.0, true) AS usable
  FROM feats f LEFT JOIN ar c ON c.feature = f.feature AND c.grp = 'control'
               LEFT JOIN ar e ON e.feature = f.feature AND e.grp = 'experimental')"""

USABLE_FEATURES_SQL = f"WITH RECURSIVE {USABLE_CTE} SELECT * FROM usable"

PREPROCESS_REPORT_SQL = f"""WITH RECURSIVE {USABLE_CTE},
init AS (SELECT CASE WHEN label = 1 THEN 'experimental' ELSE 'control' END AS grp, count(*) AS initial
         FROM matrix GROUP BY 1),
fin AS (SELECT grp, count(*) AS final FROM ag GROUP BY grp),
res AS (SELECT ar.grp, avg(ar.pct) AS mean_missing_pct
        FROM ar JOIN usable u ON u.feature = ar.feature AND u.usable GROUP BY ar.grp)
SELECT i.grp AS "group", i.initial, coalesce(f.final, 0) AS final,
       i.initial - coalesce(f.final, 0) AS removed, r.mean_missing_pct
FROM init i LEFT JOIN fin f USING (grp) LEFT JOIN res r USING (grp)"""
