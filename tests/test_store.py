"""Stored passes: rewrites never double rows, restarts equal one run, merges are idempotent."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketflow.operators.ledger import distinct_ledger
from ticketflow.operators.snapshot import changed_column_counts
from ticketflow.plans import daily, incident_store, ledger_store, store
from ticketflow.plans.triage import TriagePass
from ticketflow.sources.tables import read_inputs, read_table


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, data_dir("sf0.001"))


def test_write_twice_and_restart(spark, inputs):
    root = tempfile.mkdtemp(prefix="ticketflow-runs-")
    single = tempfile.mkdtemp(prefix="ticketflow-runs-")
    once = store.write_pass(spark, TriagePass(inputs, run_id="r1"), single)
    store.write_pass(spark, TriagePass(inputs, run_id="r1"), root, tables=["actions", "new_calls"])
    assert not store.is_complete(spark, f"{root}/r1")
    again = store.write_pass(spark, TriagePass(inputs, run_id="r1"), root)
    assert store.is_complete(spark, f"{root}/r1")
    assert once == again
    assert once == store.read_counts(spark, f"{single}/r1", store.PASS_TABLES)
    for t in store.PASS_TABLES:
        a = sorted(store.stored_table(spark, root, "r1", t).collect())
        b = sorted(store.stored_table(spark, single, "r1", t).collect())
        assert a == b, t
    assert again["incidents_next"] == inputs.incidents.count()
    notes3 = store.stored_table(spark, root, "r1", "notes").where("phase = 3").count()
    assert again["emails"] == again["warning_stamps"] == notes3


def test_completed_run_is_left_alone(spark, inputs):
    root = tempfile.mkdtemp(prefix="ticketflow-runs-")
    store.write_pass(spark, TriagePass(inputs, run_id="r2"), root)
    files = sorted(spark.read.parquet(f"{root}/r2/actions").inputFiles())
    store.write_pass(spark, TriagePass(inputs, run_id="r2"), root)
    assert sorted(spark.read.parquet(f"{root}/r2/actions").inputFiles()) == files


def test_incremental(spark, inputs):
    root = tempfile.mkdtemp(prefix="ticketflow-inc-")
    p = TriagePass(inputs)
    first, pos = store.incremental_pass(spark, p, root)
    assert pos == inputs.candidates.agg(F.max("seq")).collect()[0][0]
    assert sorted(first.collect()) == sorted(p.actions.collect())
    later, _ = store.incremental_pass(spark, p, root)
    assert later.count() == 0
    cut = 500
    part, _ = store.incremental_pass(spark, p, tempfile.mkdtemp(prefix="ticketflow-inc-"), after_seq=cut)
    only = TriagePass(inputs.with_(candidates=inputs.candidates.where(F.col("seq") > cut)))
    assert sorted(part.collect()) == sorted(only.actions.collect())


def test_upsert_store(spark, inputs):
    p = TriagePass(inputs)
    path = tempfile.mkdtemp(prefix="ticketflow-store-") + "/incidents"
    incident_store.create_store(spark, inputs.incidents, path, bucket_rows=100)
    changes = incident_store.upsert(spark, path, p.incidents_next)
    expected = changed_column_counts(inputs.incidents, p.incidents_next)
    assert sorted(changes.collect()) == sorted(expected.collect())
    stored = incident_store.read_store(spark, path)
    assert sorted(stored.collect()) == sorted(p.incidents_next.collect())
    assert incident_store.upsert(spark, path, p.incidents_next).count() == 0


def _bucket_files(path):
    found = {}
    for file in glob.glob(f"{path}/bucket=*/*.parquet"):
        found.setdefault(file.split("/")[-2], set()).add(file)
    return found


def test_buckets_split_as_the_ticket_table_grows(spark, inputs):
    path = tempfile.mkdtemp(prefix="ticketflow-store-") + "/incidents"
    tickets = inputs.incidents
    incident_store.create_store(spark, tickets.limit(20), path, bucket_rows=60)
    assert len(_bucket_files(path)) == 1
    incident_store.add_tickets(spark, path, tickets, bucket_rows=60)
    incident_store.add_tickets(spark, path, tickets, bucket_rows=60)
    assert sorted(incident_store.read_store(spark, path).collect()) == sorted(tickets.collect())
    sizes = [r["count"] for r in incident_store.read_buckets(spark, path)[0].groupBy("bucket").count().collect()]
    assert max(sizes) <= 60 and len(sizes) < 6 * tickets.count() / 60
    # Three changed tickets rewrite three buckets at most.
    before = _bucket_files(path)
    changed = tickets.orderBy("incident_id").limit(3).withColumn("last_comment", F.lit("changed"))
    assert incident_store.upsert(spark, path, changed).count() == 3
    after = _bucket_files(path)
    assert before.keys() == after.keys() and 1 <= sum(before[b] != after[b] for b in before) <= 3


def test_a_split_stopped_between_its_steps_loses_and_doubles_nothing(spark, inputs, monkeypatch):
    path = tempfile.mkdtemp(prefix="ticketflow-store-") + "/incidents"
    incident_store.create_store(spark, inputs.incidents, path, bucket_rows=10**6)
    write = incident_store.replace_buckets

    def stop_before_old(rows, path, stage):
        if stage.endswith("/old"):
            raise RuntimeError("stopped")
        write(rows, path, stage)

    monkeypatch.setattr(incident_store, "replace_buckets", stop_before_old)
    with pytest.raises(RuntimeError, match="stopped"):
        incident_store.split_large_buckets(spark, path, 200)
    assert len(_bucket_files(path)) == 2
    assert sorted(incident_store.read_store(spark, path).collect()) == sorted(inputs.incidents.collect())
    monkeypatch.undo()
    incident_store.split_large_buckets(spark, path, 200)
    assert sorted(incident_store.read_store(spark, path).collect()) == sorted(inputs.incidents.collect())


def test_merge_ledger_idempotent(spark, inputs):
    log = read_table(spark, data_dir("sf0.001"), "action_log")
    p = TriagePass(inputs, run_id="run-20240229T120000Z")
    path = tempfile.mkdtemp(prefix="ticketflow-ledger-") + "/ledger"
    first = sorted(ledger_store.merge_actions(spark, path, p.actions, p.run_id, p.as_of, log).collect())
    second = sorted(ledger_store.merge_actions(spark, path, p.actions, p.run_id, p.as_of).collect())
    assert first == second
    assert len(first) == distinct_ledger(log).count() + p.actions.count()


def test_resume_law(spark, inputs):
    log = read_table(spark, data_dir("sf0.001"), "action_log")
    p = TriagePass(inputs, run_id="run-20240228T060000Z")
    path = tempfile.mkdtemp(prefix="ticketflow-ledger-") + "/ledger"
    missing = ledger_store.append_missing(spark, path, p.actions, p.run_id, p.as_of, log)
    recorded = ledger_store.read_ledger(spark, path).where(F.col("run_id") == p.run_id).select("seq", "action").distinct()
    expected = p.actions.select("seq", "action")
    assert expected.join(recorded, ["seq", "action"], "left_anti").count() == 0
    assert missing.join(log.where(F.col("run_id") == p.run_id), ["seq", "action"], "left_semi").count() == 0


def test_second_pass_laws(spark, inputs):
    p = TriagePass(inputs)
    second = daily.second_pass(spark, p, tempfile.mkdtemp(prefix="ticketflow-runs-"))
    acts = second.actions
    assert acts.where("action in ('auto_close', 'call')").count() == 0
    closed = p.actions.where("action = 'auto_close'").select("incident_id")
    first = p.actions.where("action in ('soft_close', 'warn', 'activate')").join(closed, "incident_id", "left_anti")
    assert sorted(first.select(*acts.columns).collect()) == sorted(acts.collect())


def test_select_and_triage_law(spark):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="ticketflow-daily-")
    from ticketflow.config import DEFAULT_AS_OF

    p = daily.select_and_triage(
        spark, read_table(spark, folder, "incidents"), read_table(spark, folder, "holidays"),
        read_table(spark, folder, "phone_calls"), read_table(spark, folder, "support_user"),
        read_table(spark, folder, "codes"), DEFAULT_AS_OF, root,
    )
    listed = p.inputs.candidates
    seqs = sorted(r[0] for r in listed.select("seq").collect())
    assert seqs == list(range(len(seqs)))
    ordered = [tuple(r) for r in listed.orderBy("seq").select("incident_id", "selection_type").collect()]
    assert ordered == sorted(ordered)
    per = p.actions.where("action in ('auto_close', 'soft_close', 'warn')").groupBy("incident_id").count()
    assert per.where("count > 1").count() == 0


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_an_input_is_never_overwritten(spark, inputs, scheme):
    root = tempfile.mkdtemp(prefix="ticketflow-guard-")
    inputs.candidates.write.parquet(f"{root}/r1/actions")
    inputs.candidates.write.parquet(f"{root}/r1/selected")
    inside = TriagePass(inputs.with_(candidates=spark.read.parquet(f"{root}/r1/actions")), run_id="r1")
    with pytest.raises(ValueError, match="refusing"):
        store.write_pass(spark, inside, scheme + root)
    beside = TriagePass(inputs.with_(candidates=spark.read.parquet(f"{root}/r1/selected")), run_id="r1")
    store._guard_inputs(spark, beside, f"{scheme}{root}/r1")
