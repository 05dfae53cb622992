"""Jobs on the ticket table leave the tickets that don't change where they are."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.config import TriageConfig
from ticketflow.operators.membership import split_by_keys, without_keys
from ticketflow.operators.snapshot import SNAPSHOT_COLUMNS, apply_decisions
from ticketflow.plans import incident_store

AT = datetime(2024, 3, 1, tzinfo=timezone.utc)


def name(n):
    return f"{n:08x}-0000-4000-8000-000000000001"


def tickets(spark, **values):
    """400 tickets in four partitions, empty but for ``values``."""
    made = {"incident_id": F.format_string("%08x-0000-4000-8000-000000000001", "id"), **values}
    return spark.range(0, 400, 1, 4).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.INCIDENTS.fields])


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_keys_split_rows_and_nulls_and_repeats_stay(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, n int")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "k string")
    doubtful, free = split_by_keys(rows, keys, "k")
    assert {r.n for r in doubtful.collect()} >= {1, 2} and {r.n for r in free.collect()} <= {3, 4}
    assert sorted(r.n for r in without_keys(rows, keys, "k").collect()) == [3, 4]
    assert without_keys(rows, keys.limit(0), "k").count() == 4


def test_a_pass_moves_only_tickets_that_it_changes(spark, no_broadcast):
    decisions = spark.createDataFrame(
        [(name(7), True, True, False, False, False), (name(8), False, False, True, True, True)],
        "incident_id string, closed boolean, active boolean, has_soft_close boolean, has_warn boolean, has_activate boolean")
    after = apply_decisions(tickets(spark), decisions, TriageConfig(), AT, F.lit("f"), F.lit("s"))
    rows = {r.incident_id: r for r in after.select("incident_id", "status", F.spark_partition_id().alias("place")).collect()}
    assert len(rows) == 400 and rows[name(7)].status == TriageConfig().close_status
    assert all(rows[name(n)].place == n // 100 and rows[name(n)].status is None for n in range(400) if n != 7)


def test_a_merge_takes_up_only_changed_tickets(spark, tmp_path):
    path = f"{tmp_path}/incidents"
    only = lambda n, value: F.when(F.col("id") == n, F.lit(value))
    incident_store.create_store(spark, tickets(spark, status=only(3, "x")), path)
    changes = incident_store.upsert(spark, path, tickets(spark, close_reason=only(3, "x")))
    assert [tuple(r) for r in changes.collect()] == [(name(3), 2)]
    assert [r.incident_id for r in spark.read.parquet(f"{path}__stage/*/updated").collect()] == [name(3)]
    stored = incident_store.read_store(spark, path)
    assert stored.count() == 400 and [r.incident_id for r in stored.where("close_reason = 'x' and status is null").collect()] == [name(3)]


def test_restored_stamps_come_from_tickets_read_once(spark, tmp_path):
    path = f"{tmp_path}/incidents"
    incident_store.create_store(spark, tickets(spark), path)
    log = spark.createDataFrame([(name(5), "warn", AT), (name(5), "warn", AT), (name(6), "activate", AT)], "incident_id string, action string, logged_at timestamp")
    found = incident_store.restore_warning_stamps(spark, path, log).collect()
    assert [(r.incident_id, r.old_warned_at, r.warned_at is not None) for r in found] == [(name(5), None, True)]
    assert set(SNAPSHOT_COLUMNS) <= set(spark.read.parquet(f"{path}__restored/*").columns)
    assert incident_store.restore_warning_stamps(spark, path, log).count() == 0
