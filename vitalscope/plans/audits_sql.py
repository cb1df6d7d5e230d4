"""SQL statements of the raw-table audits, for comparison with the DataFrame jobs.

Each statement reads the tables as views named after them and returns the
same columns, in the same order, as the matching ``run_*`` function.
"""

ADMISSIONS_VALIDATE_SQL = """
WITH a AS (
  SELECT DISTINCT subject_id, hadm_id, admittime, dischtime FROM admissions
)
SELECT subject_id, hadm_id, admittime, dischtime,
       CASE WHEN dischtime IS NULL THEN 'no_discharge'
            WHEN dischtime < admittime THEN 'inverted' ELSE 'ok' END AS status,
       CASE WHEN dischtime IS NOT NULL AND dischtime >= admittime
            THEN (epoch_us(dischtime) - epoch_us(admittime)) / 3600000000.0 END AS los_hours
FROM a
"""

LAB_RESULT_DEDUP_SQL = """
WITH r AS (
  SELECT *,
         row_number() OVER (PARTITION BY specimen_id, itemid, charttime, value
                            ORDER BY storetime ASC NULLS LAST, labevent_id ASC) AS rn,
         count(*) OVER (PARTITION BY specimen_id, itemid, charttime, value) AS copies
  FROM labevents
)
SELECT labevent_id, subject_id, hadm_id, specimen_id, itemid, charttime, storetime, value, valuenum,
       valueuom, ref_range_lower, ref_range_upper, flag, priority, comments, copies
FROM r WHERE rn = 1
"""

LAB_ABNORMAL_RATE_SQL = f"""
WITH d AS ({LAB_RESULT_DEDUP_SQL})
SELECT itemid, count(*) AS results,
       count(*) FILTER (WHERE flag = 'abnormal') AS abnormal,
       count(*) FILTER (WHERE flag = 'abnormal') / count(*) AS abnormal_share,
       count(*) FILTER (WHERE valuenum IS NULL) AS text_only
FROM d GROUP BY itemid
"""

PROCEDURE_ORDER_UPSERT_SQL = """
WITH r AS (
  SELECT DISTINCT subject_id, hadm_id, stay_id, orderid, starttime, endtime, storetime, itemid, value,
         valueuom, location, statusdescription
  FROM procedureevents
), o AS (
  SELECT *, row_number() OVER (PARTITION BY orderid
                               ORDER BY storetime DESC NULLS LAST, starttime DESC NULLS LAST,
                                        endtime DESC NULLS LAST, subject_id DESC, hadm_id DESC,
                                        stay_id DESC NULLS LAST, itemid DESC, value DESC NULLS LAST,
                                        valueuom DESC NULLS LAST, location DESC NULLS LAST,
                                        statusdescription DESC NULLS LAST) AS rn
  FROM r
)
SELECT subject_id, hadm_id, stay_id, orderid, starttime, endtime, storetime, itemid, value, valueuom,
       location, statusdescription
FROM o WHERE rn = 1
"""

CHARTING_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT stay_id, charttime FROM chartevents WHERE itemid = 220045 AND stay_id IS NOT NULL
), g AS (
  SELECT stay_id, lag(charttime) OVER (PARTITION BY stay_id ORDER BY charttime) AS gap_start,
         charttime AS gap_end
  FROM t
)
SELECT stay_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM g
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 4.0
"""

CHARTING_VOLUME_SQL = """
SELECT hadm_id, count(*) AS rows, count(DISTINCT itemid) AS items,
       count(*) / (SELECT count(*) FROM chartevents) AS share
FROM chartevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(charttime AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE storetime > charttime + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE storetime IS NULL) AS no_store,
       max((epoch_us(storetime) - epoch_us(charttime)) / 3600000000.0) AS max_delay_hours
FROM chartevents GROUP BY CAST(charttime AS DATE)
"""

CXR_LABELER_AGREEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM cxr_labels),
s AS (
  SELECT study_id FROM d GROUP BY study_id
  HAVING count(*) FILTER (WHERE labeler = 'CheXpert') = 1 AND count(*) FILTER (WHERE labeler = 'NegBio') = 1
),
c AS (SELECT d.* FROM d JOIN s USING (study_id) WHERE labeler = 'CheXpert'),
n AS (SELECT d.* FROM d JOIN s USING (study_id) WHERE labeler = 'NegBio'),
pairs AS (
  SELECT 'pneumothorax' AS finding, c.pneumothorax AS a, n.pneumothorax AS b FROM c JOIN n USING (study_id)
  UNION ALL SELECT 'pleural_effusion', c.pleural_effusion, n.pleural_effusion FROM c JOIN n USING (study_id)
  UNION ALL SELECT 'lung_opacity', c.lung_opacity, n.lung_opacity FROM c JOIN n USING (study_id)
  UNION ALL SELECT 'support_devices', c.support_devices, n.support_devices FROM c JOIN n USING (study_id)
  UNION ALL SELECT 'no_finding', c.no_finding, n.no_finding FROM c JOIN n USING (study_id)
)
SELECT finding, count(*) AS studies,
       count(*) FILTER (WHERE a IS NOT DISTINCT FROM b) AS agree,
       count(*) FILTER (WHERE a = 1.0 AND b = 1.0) AS both_positive
FROM pairs GROUP BY finding
"""
