"""Queries whose exact rows are open, checked for the properties they promise on the given tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vitalscope.plans import diagnostics as D
from vitalscope.plans import quality as Q
from vitalscope.sources.cohort import cohort_build
from vitalscope.sources.tables import KEY, Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_group_kfold_balanced_on_tables(spark, folder):
    out = D.run_group_kfold(spark, folder).cache()
    per_subject = out.groupBy("subject_id").agg(F.countDistinct("fold").alias("k"), F.count(F.lit(1)).alias("n"))
    assert per_subject.filter("k > 1").count() == 0
    largest = per_subject.agg(F.max("n")).first()[0]
    sizes = [r["count"] for r in out.groupBy("fold").count().collect()]
    sizes += [0] * (5 - len(sizes))
    mean = sum(sizes) / 5
    assert all(abs(s - mean) <= largest for s in sizes)
    assert out.select(*KEY).distinct().count() == out.count()


def test_downsample_controls_exact_size_and_repeatable(spark, folder):
    cohort = cohort_build(Tables(spark, folder))
    n_controls = cohort.filter("label = 0").count()
    n_cases = cohort.filter("label = 1").count()
    want = min(n_controls, max(math.floor(0.05 * n_controls), 10 * n_cases))
    out = Q.run_downsample_controls(spark, folder)
    rows = sorted(tuple(r) for r in out.collect())
    assert sum(1 for r in rows if r[2] == 0) == want
    assert sum(1 for r in rows if r[2] != 0) == cohort.filter("label != 0").count()
    assert len(set(r[:2] for r in rows)) == len(rows)
    assert sorted(tuple(r) for r in Q.run_downsample_controls(spark, folder).collect()) == rows


def test_sample_rows_size_and_membership(spark, folder):
    chart = Tables(spark, folder).chartevents
    out = Q.run_sample_rows(spark, folder)
    n = chart.count()
    got = out.collect()
    assert len(got) == min(500, n)
    # Every drawn row exists in the table at least as often as it was drawn.
    drawn = out.groupBy(*chart.columns).count().withColumnRenamed("count", "drawn")
    have = chart.groupBy(*chart.columns).count().withColumnRenamed("count", "have")
    cond = [drawn[c].eqNullSafe(have[c]) for c in chart.columns]
    joined = drawn.join(have, cond, "left")
    assert joined.filter(F.col("have").isNull() | (F.col("drawn") > F.col("have"))).count() == 0
