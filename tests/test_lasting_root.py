"""Jobs called again with the same root go on from what they stored."""

from __future__ import annotations

from conftest import data_dir
from ticketflow import jobs


def test_nothing_is_done_twice(spark, tmp_path):
    folder = data_dir("sf0.001")
    for job in (jobs.incremental_triage, jobs.upsert_incident_store, jobs.resume_pass_from_ledger):
        root = str(tmp_path / job.__name__)
        assert job(spark, folder, root=root).count() > 0
        assert job(spark, folder, root=root).count() == 0, job.__name__


def test_merging_another_run_keeps_the_first(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    first = jobs.merge_actions_into_ledger(spark, folder, "run-a", root=root).where("run_id = 'run-a'").count()
    both = jobs.merge_actions_into_ledger(spark, folder, "run-b", root=root)
    assert first > 0 and both.where("run_id = 'run-a'").count() == both.where("run_id = 'run-b'").count() == first


def test_resumed_actions_have_their_outputs(spark, tmp_path):
    root = str(tmp_path)
    done = {r[0]: r[1] for r in jobs.resume_pass_from_ledger(spark, data_dir("sf0.001"), root=root).groupBy("phase").count().collect()}
    jobs.resume_pass_from_ledger(spark, data_dir("sf0.001"), root=root)
    stored = lambda name: spark.read.parquet(f"{root}/{name}").count()
    assert stored("closures") == done.get(1, 0)
    assert stored("comments") == done.get(2, 0) + done.get(4, 0)
    assert stored("emails") == stored("warning_stamps") == done.get(3, 0)
    assert stored("notes") == sum(done.get(phase, 0) for phase in range(1, 5))
    assert stored("new_calls") == done.get(5, 0)


def test_owed_records_are_stored_once(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    owed = {r[0]: r[1] for r in jobs.resume_pass_from_ledger(spark, folder).groupBy("phase").count().collect()}
    records = jobs.resumed_pass_records(spark, folder, root=root)
    got = {(r[0], r[1]): r[2] for r in records.groupBy("table_name", "phase").count().collect()}
    tables = {1: ["closures", "notes"], 2: ["comments", "notes"], 3: ["emails", "notes", "warning_stamps"], 4: ["comments", "notes"], 5: ["new_calls"]}
    assert got == {(t, phase): n for phase, n in owed.items() for t in tables[phase]} and got
    assert records.where("text is null and table_name not in ('emails', 'warning_stamps')").count() == 0
    assert jobs.resumed_pass_records(spark, folder, root=root).count() == 0
