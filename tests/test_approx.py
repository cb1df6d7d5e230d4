"""Approximate audits stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest

from vitalscope.plans import audits as A

from .compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_patients_per_day_within_two_percent(spark, folder):
    got = {r["day"]: r for r in A.run_patients_per_day_approx(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT CAST(charttime AS DATE), count(DISTINCT subject_id), count(*) FROM chartevents GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, patients, rows in exact:
        assert got[day]["rows"] == rows
        assert abs(got[day]["patients"] - patients) <= 0.02 * patients


def test_vital_quantiles_rank_within_one_percent(spark, folder):
    con = duck(folder)
    got = A.run_vital_quantiles_approx(spark, folder).collect()
    assert got
    for r in got:
        vals = sorted(v for (v,) in con.execute(
            f"SELECT valuenum FROM chartevents WHERE itemid = {r['itemid']} AND isfinite(valuenum)").fetchall())
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            v = r[col]
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert hi >= lo, f"{col} is not a value of item {r['itemid']}"
            # Some rank the value occupies lies within 1 % of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
