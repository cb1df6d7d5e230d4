"""Reference SQL (DuckDB dialect) for the extraction queries.

Each constant states, over the raw tables registered as views under their
own names, what the matching query returns; the tests compare the two.
"""

from __future__ import annotations

from ..functions.items import CHEST_TUBE_ICD9, CHEST_TUBE_ITEM, LAB_ITEMS, VITAL_ITEMS

_VITALS = ", ".join(str(i) for i in VITAL_ITEMS)
_LABS = ", ".join(str(i) for i in LAB_ITEMS)
_CODES = ", ".join(f"'{c}'" for c in CHEST_TUBE_ICD9)
VAR_CASE = ("CASE itemid " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in {**VITAL_ITEMS, **LAB_ITEMS}.items())
            + " ELSE 'unknown_' || CAST(itemid AS VARCHAR) END")

COHORT_CTE = """
cohort AS (
  SELECT subject_id, hadm_id,
         CASE min(prio) WHEN 0 THEN 1 WHEN 1 THEN 0 ELSE -1 END AS label,
         CASE min(prio) WHEN 0 THEN 'gold' WHEN 1 THEN 'clean' ELSE 'silver' END AS cohort
  FROM (SELECT subject_id, hadm_id, 0 AS prio FROM cohort_gold
        UNION ALL SELECT subject_id, hadm_id, 1 FROM cohort_clean
        UNION ALL SELECT subject_id, hadm_id, 2 FROM cohort_silver) l
  WHERE EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = l.subject_id AND a.hadm_id = l.hadm_id)
  GROUP BY subject_id, hadm_id)"""

PLACED_CTE = f"""
coded AS (
  SELECT DISTINCT subject_id, hadm_id FROM procedures_icd
  WHERE icd_version = 9 AND icd_code IN ({_CODES})),
placed AS (
  SELECT pe.subject_id, pe.hadm_id, min(pe.starttime) AS procedure_time
  FROM procedureevents pe
  WHERE (pe.itemid = {CHEST_TUBE_ITEM} OR pe.itemid IN (
          SELECT itemid FROM d_items
          WHERE contains(lower(label), 'chest tube') AND contains(lower(label), 'placed')))
    AND EXISTS (SELECT 1 FROM coded c WHERE c.subject_id = pe.subject_id AND c.hadm_id = pe.hadm_id)
  GROUP BY pe.subject_id, pe.hadm_id)"""

REF_CTE = COHORT_CTE + "," + PLACED_CTE + """,
admit AS (SELECT subject_id, hadm_id, min(admittime) AS admittime FROM admissions GROUP BY subject_id, hadm_id),
ref AS (
  SELECT * FROM (
    SELECT c.subject_id, c.hadm_id, c.label, a.admittime,
           CASE WHEN c.label = 1 THEN p.procedure_time ELSE a.admittime + INTERVAL 24 HOUR END AS reference_time
    FROM cohort c LEFT JOIN admit a USING (subject_id, hadm_id)
                  LEFT JOIN placed p USING (subject_id, hadm_id)) x
  WHERE reference_time IS NOT NULL)"""

LOOKBACK_CTE = REF_CTE + f""",
meas AS (
  SELECT subject_id, hadm_id, charttime, itemid, valuenum, 'vital' AS data_type FROM chartevents
  WHERE itemid IN ({_VITALS}) AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND hadm_id IS NOT NULL
  UNION ALL
  SELECT subject_id, hadm_id, charttime, itemid, valuenum, 'abg' AS data_type FROM labevents
  WHERE itemid IN ({_LABS}) AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND hadm_id IS NOT NULL),
lookback AS (
  SELECT m.subject_id, m.hadm_id, m.charttime, m.itemid, m.valuenum,
         {VAR_CASE.replace('itemid', 'm.itemid')} AS var_name, m.data_type, r.reference_time,
         (epoch_us(r.reference_time) - epoch_us(m.charttime)) / 60000000.0 AS minutes_before_ref, r.label
  FROM meas m JOIN ref r ON m.subject_id = r.subject_id AND m.hadm_id = r.hadm_id
   AND m.charttime >= r.reference_time - INTERVAL 3 HOUR AND m.charttime <= r.reference_time)"""

SCAN_VITALS_SQL = f"""WITH {COHORT_CTE}
SELECT ce.subject_id, ce.hadm_id, ce.charttime, ce.itemid, ce.valuenum FROM chartevents ce
WHERE ce.itemid IN ({_VITALS}) AND ce.valuenum IS NOT NULL
  AND EXISTS (SELECT 1 FROM cohort c WHERE c.subject_id = ce.subject_id AND c.hadm_id = ce.hadm_id)"""

SCAN_LABS_SQL = f"""WITH {COHORT_CTE}
SELECT le.subject_id, le.hadm_id, le.charttime, le.itemid, le.valuenum FROM labevents le
WHERE le.itemid IN ({_LABS}) AND le.valuenum IS NOT NULL
  AND EXISTS (SELECT 1 FROM cohort c WHERE c.subject_id = le.subject_id AND c.hadm_id = le.hadm_id)"""

SCAN_ADMISSIONS_SQL = f"""WITH {COHORT_CTE}
SELECT DISTINCT a.subject_id, a.hadm_id, a.admittime, a.dischtime FROM admissions a
WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.subject_id = a.subject_id AND c.hadm_id = a.hadm_id)"""

COHORT_SEMIJOIN_SQL = f"""WITH {COHORT_CTE}
SELECT ce.* FROM chartevents ce
WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.subject_id = ce.subject_id AND c.hadm_id = ce.hadm_id)"""

LABEL_MATCH_ITEMS_SQL = """SELECT itemid, label FROM d_items
WHERE contains(lower(label), 'chest tube') AND contains(lower(label), 'placed')"""

PROCEDURE_TIME_SQL = f"WITH {PLACED_CTE.strip()} SELECT subject_id, hadm_id, procedure_time FROM placed"

REFERENCE_TIMES_SQL = f"WITH {REF_CTE} SELECT subject_id, hadm_id, label, admittime, reference_time FROM ref"

ANCHOR_RULE_CHECK_SQL = f"""WITH {REF_CTE}
SELECT subject_id, hadm_id, label,
       (epoch_us(reference_time) - epoch_us(admittime)) / 3600000000.0 AS hours_after_admit
FROM ref WHERE reference_time < admittime + INTERVAL 3 HOUR"""

LOOKBACK_MEASUREMENTS_SQL = f"WITH {LOOKBACK_CTE} SELECT * FROM lookback"

EXTRACT_SUMMARY_SQL = f"""WITH {LOOKBACK_CTE}
SELECT var_name, count(*) AS records, count(DISTINCT (subject_id, hadm_id)) AS entities
FROM lookback GROUP BY ROLLUP (var_name)"""

ITEM_TO_VARIABLE_SQL = f"""SELECT itemid, {VAR_CASE} AS var_name FROM (
  SELECT itemid FROM chartevents UNION SELECT itemid FROM labevents) i"""

DISTINCT_KEYS_SQL = f"""SELECT subject_id, hadm_id, count(*) AS n_codes FROM procedures_icd
WHERE icd_version = 9 AND icd_code IN ({_CODES}) GROUP BY subject_id, hadm_id"""

COHORT_BUILD_SQL = f"WITH {COHORT_CTE} SELECT subject_id, hadm_id, label, cohort FROM cohort"

GROUP_NAME_SQL = f"""WITH {COHORT_CTE}
SELECT subject_id, hadm_id, label, CASE WHEN label = 1 THEN 'experimental' ELSE 'control' END AS "group"
FROM cohort"""

DROP_WEAK_LABEL_SQL = f"WITH {COHORT_CTE} SELECT subject_id, hadm_id, label, cohort FROM cohort WHERE label <> -1"

CLASS_BALANCE_SQL = f"""WITH {COHORT_CTE}
SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
       count(*) FILTER (WHERE label = 0) / greatest(count(*) FILTER (WHERE label = 1), 1) AS pos_weight
FROM cohort WHERE label <> -1"""

COHORT_OVERLAP_AUDIT_SQL = """
WITH l AS (SELECT subject_id, hadm_id, 'gold' AS list FROM cohort_gold
           UNION ALL SELECT subject_id, hadm_id, 'clean' FROM cohort_clean
           UNION ALL SELECT subject_id, hadm_id, 'silver' FROM cohort_silver),
k AS (SELECT subject_id, hadm_id, string_agg(DISTINCT list, ',' ORDER BY list) AS lists, count(*) AS copies,
             count(DISTINCT list) AS n_lists FROM l GROUP BY subject_id, hadm_id),
j AS (SELECT k.*, EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = k.subject_id
                          AND a.hadm_id = k.hadm_id) AS known FROM k)
SELECT subject_id, hadm_id, lists, copies, known FROM j WHERE copies > n_lists OR n_lists > 1 OR NOT known"""

COHORT_DEFINITION_SQL = """
WITH adm AS (SELECT subject_id, hadm_id, min(admittime) AS admittime, max(dischtime) AS dischtime
             FROM admissions GROUP BY subject_id, hadm_id),
dx AS (SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
       WHERE (icd_version = 9 AND starts_with(upper(trim(icd_code)), '512'))
          OR (icd_version = 10 AND (starts_with(upper(trim(icd_code)), 'J93')
                                    OR starts_with(upper(trim(icd_code)), 'S270')))),
pr AS (SELECT DISTINCT subject_id, hadm_id FROM procedures_icd
       WHERE icd_version = 9 AND upper(trim(icd_code)) IN ('3491', '3404')),
st AS (SELECT a.subject_id, a.hadm_id, max(CASE WHEN s.pneumothorax = 1.0 THEN 1 ELSE 0 END) AS ptx
       FROM adm a JOIN cxr_labels s ON s.subject_id = a.subject_id AND s.study_time >= a.admittime
        AND (a.dischtime IS NULL OR s.study_time <= a.dischtime)
       GROUP BY a.subject_id, a.hadm_id),
f AS (SELECT a.subject_id, a.hadm_id, dx.hadm_id IS NOT NULL AS is_dx, pr.hadm_id IS NOT NULL AS is_pr,
             st.hadm_id IS NOT NULL AS has_study, coalesce(st.ptx = 1, false) AS ptx
      FROM adm a LEFT JOIN dx USING (subject_id, hadm_id) LEFT JOIN pr USING (subject_id, hadm_id)
                 LEFT JOIN st USING (subject_id, hadm_id)),
lab AS (SELECT subject_id, hadm_id,
               CASE WHEN is_dx AND is_pr THEN 1
                    WHEN is_dx AND NOT is_pr AND ptx THEN -1
                    WHEN NOT is_dx AND NOT is_pr AND has_study AND NOT ptx THEN 0 END AS label FROM f)
SELECT subject_id, hadm_id, label,
       CASE label WHEN 1 THEN 'gold' WHEN 0 THEN 'clean' ELSE 'silver' END AS cohort
FROM lab WHERE label IS NOT NULL"""
