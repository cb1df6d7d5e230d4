"""What the cohort reports return, as DuckDB SQL over the tables."""

from __future__ import annotations

from ..functions.items import DERIVED, LAB_ITEMS, VARIABLES, VITAL_ITEMS
from .extraction_sql import COHORT_BUILD_SQL, LOOKBACK_MEASUREMENTS_SQL, REFERENCE_TIMES_SQL
from .features_sql import WIDE_DERIVED_SQL

_CHARACTERISTICS = ["los_hours", "died", "n_measurements", *VARIABLES, *DERIVED]

COHORT_CHARACTERISTICS_SQL = f"""
WITH anchors AS ({REFERENCE_TIMES_SQL}), long AS ({LOOKBACK_MEASUREMENTS_SQL}), wide AS ({WIDE_DERIVED_SQL}),
adm AS (SELECT DISTINCT subject_id, hadm_id, admittime AS a, dischtime AS d, hospital_expire_flag AS died FROM admissions),
means AS (SELECT subject_id, hadm_id, {', '.join(f'avg("{v}") AS "{v}"' for v in [*VARIABLES, *DERIVED])} FROM wide GROUP BY ALL),
counts AS (SELECT subject_id, hadm_id, count(*) AS c FROM long GROUP BY ALL),
per AS (
  SELECT CASE r.label WHEN 1 THEN 'gold' WHEN 0 THEN 'clean' ELSE 'silver' END AS cohort,
         CASE WHEN d >= a THEN date_diff('microsecond', a, d) / 3.6e9 END AS los_hours, died::DOUBLE AS died, coalesce(c, 0)::DOUBLE AS n_measurements,
         {', '.join(f'm."{v}"' for v in [*VARIABLES, *DERIVED])}
  FROM anchors r JOIN adm USING (subject_id, hadm_id) LEFT JOIN means m USING (subject_id, hadm_id) LEFT JOIN counts USING (subject_id, hadm_id)),
cells AS ({' UNION ALL '.join(f"SELECT '{c}' AS characteristic, cohort, {chr(34)}{c}{chr(34)} AS v FROM per" for c in _CHARACTERISTICS)}),
stats AS (
  SELECT characteristic, cohort, count(v) AS n, count(*) - count(v) AS missing, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM cells GROUP BY ALL)
SELECT s.*, CASE WHEN s.std IS NOT NULL AND c.std IS NOT NULL AND s.std + c.std > 0 THEN (s.mean - c.mean) / sqrt((s.std ^ 2 + c.std ^ 2) / 2) END AS smd
FROM stats s JOIN stats c ON s.characteristic = c.characteristic AND c.cohort = 'clean'
"""

_NAMES = " ".join(f"WHEN {item} THEN '{name}'" for item, name in {**VITAL_ITEMS, **LAB_ITEMS}.items())


def _values(table: str, items: dict[int, str]) -> str:
    wanted = ", ".join(map(str, items))
    return f"""SELECT subject_id, charttime, variable, CASE WHEN variable IN ('FiO2', 'SpO2') AND valuenum > 1 THEN valuenum / 100 ELSE valuenum END AS v
      FROM (SELECT *, CASE itemid {_NAMES} END AS variable FROM {table} WHERE itemid IN ({wanted}) AND valuenum IS NOT NULL AND NOT isnan(valuenum))"""


# Both distribution functions are compared at every value that either side holds.
INPUT_DRIFT_SQL = f"""
WITH now AS (SELECT date_trunc('month', charttime)::DATE AS month, subject_id, variable, v
             FROM ({_values('chartevents', VITAL_ITEMS)} UNION ALL {_values('labevents', LAB_ITEMS)})),
trained AS ({_values('study_measurements', {**VITAL_ITEMS, **LAB_ITEMS})}),
points AS (SELECT variable, v FROM now UNION SELECT variable, v FROM trained),
t AS (SELECT variable, v, sum(coalesce(c, 0)) OVER (PARTITION BY variable ORDER BY v) / nullif(sum(coalesce(c, 0)) OVER (PARTITION BY variable), 0) AS f
      FROM points LEFT JOIN (SELECT variable, v, count(*) AS c FROM trained GROUP BY ALL) USING (variable, v)),
months AS (SELECT month, variable, count(*) AS n, count(DISTINCT subject_id) AS n_patients, quantile_cont(v, 0.5) AS median FROM now GROUP BY ALL),
own AS (SELECT month, variable, v, f, sum(coalesce(c, 0)) OVER (PARTITION BY month, variable ORDER BY v) / n AS g
        FROM months JOIN t USING (variable) LEFT JOIN (SELECT month, variable, v, count(*) AS c FROM now GROUP BY ALL) USING (month, variable, v))
SELECT month, variable, n, n_patients, median, training_median, ks FROM months
LEFT JOIN (SELECT variable, quantile_cont(v, 0.5) AS training_median FROM trained GROUP BY ALL) USING (variable)
JOIN (SELECT month, variable, max(abs(f - g)) AS ks FROM own GROUP BY ALL) USING (month, variable)
"""

# The last step needs the engineered features and is left out.
COHORT_FLOW_SQL = f"""
WITH lists AS (SELECT subject_id, hadm_id, 0 AS p FROM cohort_gold UNION ALL SELECT subject_id, hadm_id, 1 FROM cohort_clean
               UNION ALL SELECT subject_id, hadm_id, 2 FROM cohort_silver),
rows AS (
  SELECT 'listed' AS step, CASE min(p) WHEN 0 THEN 1 WHEN 1 THEN 0 ELSE -1 END AS label, subject_id, hadm_id FROM lists GROUP BY subject_id, hadm_id
  UNION ALL SELECT 'known', label, subject_id, hadm_id FROM ({COHORT_BUILD_SQL})
  UNION ALL SELECT 'anchored', label, subject_id, hadm_id FROM ({REFERENCE_TIMES_SQL})
  UNION ALL SELECT DISTINCT 'extracted', label, subject_id, hadm_id FROM ({LOOKBACK_MEASUREMENTS_SQL})),
every AS (SELECT * FROM (VALUES ('listed'), ('known'), ('anchored'), ('extracted')) s(step), (VALUES (1, 'gold'), (0, 'clean'), (-1, 'silver')) c(label, cohort))
SELECT step, cohort, count(DISTINCT (subject_id, hadm_id)) FILTER (hadm_id IS NOT NULL) AS admissions, count(DISTINCT subject_id) AS patients
FROM every LEFT JOIN rows USING (step, label) GROUP BY ALL
"""
