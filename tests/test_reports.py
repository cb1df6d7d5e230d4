"""Reports on the cohort and on the transferred model, against SQL over the same tables and against their own rules."""

from __future__ import annotations

import datetime as dt

import pytest

from vitalscope.plans import cohort_report as C
from vitalscope.plans import cohort_report_sql as CS
from vitalscope.plans import study
from vitalscope.sources.tables import Tables

from .compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_baseline_table_and_drift_match_sql(spark, folder):
    con = duck(folder)
    assert_same(C.run_cohort_characteristics(spark, folder), con, CS.COHORT_CHARACTERISTICS_SQL)
    assert_same(C.run_input_drift(spark, folder), con, CS.INPUT_DRIFT_SQL)


def test_flow_matches_sql_and_never_rises(spark, folder):
    flow = C.run_cohort_flow(spark, folder).cache()
    assert_same(flow.where("step != 'kept'"), duck(folder), CS.COHORT_FLOW_SQL)
    count = {(r.step, r.cohort): r.admissions for r in flow.collect()}
    steps = ["listed", "known", "anchored", "extracted", "kept"]
    assert len(count) == 15 and count["kept", "silver"] == 0
    assert all(count[a, c] >= count[b, c] for a, b in zip(steps, steps[1:]) for c in C.LABELS)


def test_each_measurement_feeds_the_hours_whose_lookback_holds_it(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = study.stay_measurements(Tables(spark, folder)).groupBy("subject_id", "reference_time").count().collect()
    con = duck(folder)
    items = ", ".join(map(str, study.VITAL_ITEMS)), ", ".join(map(str, study.LAB_ITEMS))
    want = con.execute(f"""
        WITH m AS (SELECT subject_id, hadm_id, charttime FROM chartevents WHERE itemid IN ({items[0]}) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
                   UNION ALL SELECT subject_id, hadm_id, charttime FROM labevents WHERE itemid IN ({items[1]}) AND valuenum IS NOT NULL AND NOT isnan(valuenum)),
        s AS (SELECT DISTINCT subject_id, hadm_id, stay_id, intime, outtime FROM icustays),
        h AS (SELECT s.*, intime + to_hours(k) AS t FROM s, range(3, 6000) r(k) WHERE outtime IS NULL OR intime + to_hours(k) <= outtime)
        SELECT stay_id, t, count(*) FROM h JOIN m USING (subject_id, hadm_id) WHERE charttime <= t AND charttime >= t - INTERVAL 3 HOURS GROUP BY ALL""").fetchall()
    plain = lambda t: t.replace(tzinfo=None) if isinstance(t, dt.datetime) else t
    assert {(r.subject_id, plain(r.reference_time), r["count"]) for r in got} == {(s, plain(t), n) for s, t, n in want} and len(want) > 100
