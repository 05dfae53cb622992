"""The hot-key split join returns exactly what the plain join returns."""

from __future__ import annotations

import pytest
from conftest import norm_rows
from pyspark.sql import functions as F

from ticketflow.operators import skew


@pytest.fixture(scope="module")
def sides(spark):
    # One hot key, a few cold ones, null keys on both sides and keys missing on the right.
    left = [(i, "hot") for i in range(40)] + [(100 + i, f"k{i % 5}") for i in range(15)] + [(200, None), (201, None)]
    right = [("hot", "H"), ("k0", "A"), ("k1", "B"), ("k9", "Z"), (None, "N")]
    return (
        spark.createDataFrame(left, "seq int, key string"),
        spark.createDataFrame(right, "key string, value string"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("listed_max", [skew.MAX_LISTED_HOT_KEYS, 0])
def test_split_join_equals_plain_join(spark, sides, how, listed_max, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_HOT_KEYS", listed_max)
    left, right = sides
    hot = skew.hot_keys(left, "key", share=0.3, min_rows=10)
    assert [r[0] for r in hot.collect()] == ["hot"]
    split = skew.join_split_hot(left, right, "key", hot, how)
    plain = left.join(right, "key", how)
    assert norm_rows(split.select("seq", "key", "value").collect()) == norm_rows(
        plain.select("seq", "key", "value").collect()
    )


def test_rows_without_a_key_stay_spread(spark):
    left = spark.range(4000).selectExpr("id", "cast(null as string) as key")
    right = spark.createDataFrame([("a", 1)], "key string, value int")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = skew.join_split_hot(left, right, "key", skew.hot_keys(left, "key", 0.3, 10), "left")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_no_hot_key_is_a_plain_join(spark, sides):
    left, right = sides
    hot = skew.hot_keys(left, "key", share=0.9, min_rows=10)
    assert hot.count() == 0
    split = skew.join_split_hot(left, right, "key", hot, "left")
    assert "Union" not in split._jdf.queryExecution().optimizedPlan().toString()
    assert split.count() == left.count()
