"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketflow import jobs
from ticketflow.functions.ids import is_real_id, normalize_id


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_per_label(spark, folder):
    cands = spark.read.parquet(data_dir(folder) + "/candidates.parquet")
    nid = normalize_id(F.col("incident_id"))
    exact = {r[0]: r[1] for r in cands.groupBy("selection_type").agg(F.count_distinct(F.when(is_real_id(nid), nid))).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_tickets_per_label(spark, data_dir(folder)).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k


def test_frequent_tickets(spark):
    folder = data_dir("sf0.01")
    cands = spark.read.parquet(folder + "/candidates.parquet")
    total = cands.count()
    nid = normalize_id(F.col("incident_id"))
    exact = {
        r[0]: r[1] / total
        for r in cands.where(is_real_id(nid)).groupBy(nid).count().collect()
    }
    got = {r[0]: r[1] for r in jobs.approx_frequent_tickets(spark, folder).collect()}
    for i, share in exact.items():
        if share >= 0.012:
            assert i in got
        if share < 0.008:
            assert i not in got
    for i, est in got.items():
        assert abs(est - exact[i]) <= 0.002


def test_frequent_tickets_small_summaries(spark):
    from ticketflow.operators.sketches import frequent_tickets

    cands = spark.read.parquet(data_dir("odd") + "/candidates.parquet").repartition(7)
    got = {r[0]: r[1] for r in frequent_tickets(cands, tracked=256).collect()}
    assert "f00fa0ba-84d4-4dd9-8100-9e3779b97f4b" in got


def test_working_age_quantiles(spark):
    folder = data_dir("sf0.01")
    ages = jobs._aged(spark, folder).where("state_since is not null")
    groups = {}
    for r in ages.select("state_internal", "state_age").collect():
        groups.setdefault(r[0], []).append(r[1])
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_working_age_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[k]):
            ranks = [i for i, x in enumerate(vals, 1) if x == v]
            target = q * n
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (k, q)


def test_daily_tickets(spark):
    log = spark.read.parquet(data_dir("sf0.01") + "/action_log.parquet")
    exact = {r[0]: r[1] for r in log.groupBy(F.to_date("logged_at")).agg(F.count_distinct("incident_id")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_daily_tickets_acted(spark, data_dir("sf0.01")).collect()}
    assert set(exact) == set(got)
    for d, v in exact.items():
        assert abs(got[d] - v) <= 0.05 * v
