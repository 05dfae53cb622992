"""Passes that follow one another: increments, lasting tickets and calls, missed days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketflow import jobs
from ticketflow.config import DEFAULT_RUN_ID
from ticketflow.plans import service, store
from ticketflow.plans.triage import TriagePass
from ticketflow.sources.tables import read_inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, data_dir("sf0.001"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_increments_take_every_row_once(spark, inputs, tmp_path):
    root, last = str(tmp_path), inputs.candidates.agg(F.max("seq")).first()[0]
    upto = lambda seq: TriagePass(inputs.with_(candidates=inputs.candidates.where(F.col("seq") <= seq)))
    first, _ = store.incremental_pass(spark, upto(400), root)
    none, position = store.incremental_pass(spark, upto(400), root)
    rest, end = store.incremental_pass(spark, upto(last), root)
    assert none.count() == 0 and (position, end) == (400, last)
    assert rest.count() > 0 and rest.where("seq <= 400").count() == 0
    assert rows(first) == rows(upto(400).actions)


def test_a_stopped_increment_is_repeated_as_it_was(spark, inputs, tmp_path, monkeypatch):
    root = str(tmp_path)
    upto = lambda seq: TriagePass(inputs.with_(candidates=inputs.candidates.where(F.col("seq") <= seq)))
    with monkeypatch.context() as m:
        # The run's outputs are complete, but the position isn't stored.
        m.setattr(store, "write_position", lambda s, r, seq, name=store.POSITION, real=store.write_position: real(s, r, seq, name) if name == store.PLANNED else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.incremental_pass(spark, upto(300), root)
    again, position = store.incremental_pass(spark, upto(600), root)
    later, end = store.incremental_pass(spark, upto(600), root)
    assert (position, end) == (300, 600) and rows(again) == rows(upto(300).actions)
    assert later.where("seq <= 300").count() == 0


def test_starts_go_on_from_each_other(spark, inputs, tmp_path, monkeypatch):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    p = TriagePass(inputs)
    first = rows(jobs.load_and_triage(spark, folder, root=root))
    assert first == rows(p.actions)
    assert rows(jobs.load_and_triage(spark, folder, root=root)) == first  # a finished run
    kept = jobs._service(spark, folder, root)
    assert rows(kept.tickets()) == rows(p.incidents_next)
    assert kept.calls().count() == inputs.phone_calls.count() + p.new_calls.count()

    with monkeypatch.context() as m:  # stops after the pass, before its calls are kept
        m.setattr(service, "new_calls_as_phone_calls", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.load_and_triage(spark, folder, run_id="second", root=root)
    assert kept.latest().run_id == DEFAULT_RUN_ID
    broken = jobs.load_and_triage(spark, folder, source=f"{folder}/nothing.parquet", run_id="unreadable", root=root)
    assert broken.count() == 0 and rows(kept.tickets()) == rows(p.incidents_next)
    second = rows(jobs.load_and_triage(spark, folder, run_id="second", root=root))
    closed = {r[1] for r in first if r[2] == 1}
    assert second == [r for r in first if r[2] in (2, 3, 4) and r[1] not in closed]
    assert kept.latest().version == 3


def test_missed_days_equal_their_rules(spark, inputs, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    found = jobs.catch_up_missed_days(spark, folder, root=root)
    got = rows(found)
    state = {r.incident_id: r.state_code for r in inputs.incidents.collect()}
    listed = inputs.candidates.withColumn("day", F.to_date("selected_at")).collect()
    latest = max(r.day for r in listed if r.day)
    called = {r.incident_id for r in rows_with_id(inputs.phone_calls)}
    want = []
    from model import batch_actions
    for day in sorted({r.day or latest for r in listed}):
        tickets = [{"incident_id": i, "state_code": s} for i, s in state.items()]
        calls = [{"phone_call_id": "x", "incident_id": i} for i in called]
        actions = batch_actions([r.asDict() for r in listed if (r.day or latest) == day], tickets, calls)
        state |= {a[1]: "Resolved" for a in actions if a[2] == 1}
        called |= {a[1] for a in actions if a[2] == 5}
        want += [(day, *a) for a in actions]
    assert len({r[0] for r in want}) > 2 and got == sorted(want)
    assert rows(jobs.catch_up_missed_days(spark, folder, root=root)) == got


def rows_with_id(calls):
    return calls.where("phone_call_id is not null and phone_call_id != '00000000-0000-0000-0000-000000000000'").select(F.lower("incident_id").alias("incident_id")).collect()


def test_a_finished_run_with_a_root_is_kept(spark, tmp_path):
    folder = data_dir("sf0.001")
    for job in (jobs.triage_pass, jobs.select_and_triage):
        root = str(tmp_path / job.__name__)
        first = rows(job(spark, folder, root=root))
        assert first == rows(job(spark, folder, root=root)) and first


def test_restored_warnings_are_restored_once(spark, tmp_path):
    folder, root = data_dir("odd"), str(tmp_path)
    assert jobs.restore_warning_stamps(spark, folder, root=root).count() > 0
    assert jobs.restore_warning_stamps(spark, folder, root=root).count() == 0
