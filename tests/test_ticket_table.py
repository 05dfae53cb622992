"""A pass over the ticket table kept bucketed in the catalog: same results, no ticket shuffle."""

from __future__ import annotations

import pytest
from conftest import data_dir, norm_rows

from ticketflow.plans.triage import TriagePass
from ticketflow.sources.tables import TABLE_SETTING, read_inputs, read_table, save_ticket_table

SETTING = TABLE_SETTING.format(name="incidents")


def scans_under_exchange(plan, needle: str, shuffled: bool = False) -> list[bool]:
    """For every scan of ``needle`` in a physical plan: whether an exchange lies above it."""
    name = plan.nodeName()
    here = shuffled or "Exchange" in name
    found = []
    if "Scan" in name and needle in plan.simpleString(1000):
        found.append(here)
    children = plan.children()
    for i in range(children.size()):
        found.extend(scans_under_exchange(children.apply(i), needle, here))
    return found


def physical(spark, df):
    """The physical plan of ``df`` as for tables too large to broadcast, before adaptive changes."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return df._jdf.queryExecution().executedPlan()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def bucketed(spark):
    folder = data_dir("sf0.01")
    table = save_ticket_table(spark, read_table(spark, folder, "incidents"), "tickets_bucketed")
    yield folder, table
    spark.sql("DROP TABLE IF EXISTS tickets_bucketed")


def with_catalog_tickets(spark, fn):
    spark.conf.set(SETTING, "tickets_bucketed")
    try:
        return fn()
    finally:
        spark.conf.unset(SETTING)


def test_catalog_setting_reads_the_table_with_declared_schema(spark, bucketed):
    folder, _ = bucketed
    files = read_table(spark, folder, "incidents")
    cat = with_catalog_tickets(spark, lambda: read_table(spark, folder, "incidents"))
    assert cat.schema == files.schema
    assert norm_rows(cat.collect()) == norm_rows(files.collect())


def test_bucketed_tickets_give_the_same_pass(spark, bucketed, tmp_path):
    folder, _ = bucketed
    plain = TriagePass(read_inputs(spark, folder))
    cat = TriagePass(with_catalog_tickets(spark, lambda: read_inputs(spark, folder)))
    assert norm_rows(cat.decisions.collect()) == norm_rows(plain.decisions.collect())
    assert norm_rows(cat.actions.collect()) == norm_rows(plain.actions.collect())
    assert norm_rows(cat.incidents_next.collect()) == norm_rows(plain.incidents_next.collect())


def test_bucketed_tickets_are_not_shuffled(spark, bucketed, tmp_path):
    folder, _ = bucketed
    p = TriagePass(with_catalog_tickets(spark, lambda: read_inputs(spark, folder)))
    decisions = physical(spark, p.decisions)
    assert scans_under_exchange(decisions, "tickets_bucketed") == [False]
    p.decisions.write.parquet(str(tmp_path / "decisions"))
    stored = p.with_stored(spark.read.parquet(str(tmp_path / "decisions")), None)
    snapshot = physical(spark, stored.incidents_next)
    assert scans_under_exchange(snapshot, "tickets_bucketed") == [False]
    # The files of the parquet folder, by contrast, are shuffled for the same join.
    plain = TriagePass(read_inputs(spark, folder))
    assert scans_under_exchange(physical(spark, plain.decisions), "incidents.parquet") == [True]
