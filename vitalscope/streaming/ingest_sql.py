"""SQL statements of the final results of the streaming jobs.

A stream drained to its end, however often it was restarted, must leave
exactly these rows; each statement reads the tables as views named after them.
"""

from ..plans.extraction_sql import LOOKBACK_MEASUREMENTS_SQL

CHART_STREAM_INGEST_SQL = """
SELECT DISTINCT subject_id, hadm_id, stay_id, charttime, storetime, itemid, value, valuenum, valueuom, warning,
       coalesce(storetime > charttime + INTERVAL 1 HOUR, false) AS is_late
FROM chartevents
WHERE hadm_id IS NOT NULL
  AND (valuenum IS NULL OR isfinite(valuenum))
  AND value IS NOT NULL AND regexp_matches(value, '\\S')
"""

VITALS_HOURLY_STREAM_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM chartevents
  WHERE itemid IN (220045, 220210, 224690, 220277, 220179, 220050, 220180, 220051, 223835, 227009, 227010)
    AND hadm_id IS NOT NULL AND isfinite(valuenum)
)
SELECT hadm_id, itemid, date_trunc('hour', charttime) AS hour, count(*) AS n, avg(valuenum) AS mean_value,
       min(valuenum) AS min_value, max(valuenum) AS max_value
FROM d GROUP BY hadm_id, itemid, date_trunc('hour', charttime)
"""

# Drained, the live lookback table holds exactly the batch lookback rows.
LOOKBACK_STREAM_SQL = LOOKBACK_MEASUREMENTS_SQL
