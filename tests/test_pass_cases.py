"""Routing, guards and payloads of a pass on hand-written cases and against a row-by-row model."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cases import CASES, build, case_id
from conftest import data_dir
from model import batch_actions
from ticketflow.config import TriageConfig
from ticketflow.plans.triage import TriagePass
from ticketflow.sources.tables import read_inputs


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_cases_route_and_guard(spark):
    p = TriagePass(build(spark))
    got = defaultdict(list)
    for r in sorted(p.actions.collect(), key=lambda r: (r["phase"], r["seq"])):
        got[r["incident_id"]].append(r["action"])
    for name, (_, _, _, expected) in CASES.items():
        assert got.get(case_id(name), []) == expected, name
    # NIL and null ids give nothing (G15, G16).
    assert set(got) <= {case_id(n) for n in CASES}


def test_cases_match_model(spark):
    inputs = build(spark)
    p = TriagePass(inputs)
    expected = batch_actions(_rows(inputs.candidates), _rows(inputs.incidents), _rows(inputs.phone_calls))
    assert sorted(tuple(r) for r in p.actions.collect()) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pass_matches_model_on_tables(spark, folder):
    inputs = read_inputs(spark, data_dir(folder))
    expected = batch_actions(_rows(inputs.candidates), _rows(inputs.incidents), _rows(inputs.phone_calls))
    got = sorted(tuple(r) for r in TriagePass(inputs).actions.collect())
    assert got == expected


def test_hot_split_does_not_change_results(spark):
    inputs = read_inputs(spark, data_dir("sf0.01"))
    plain = TriagePass(inputs, TriageConfig(hot_min_rows=10**12))
    split = TriagePass(inputs, TriageConfig(hot_min_rows=2, hot_share=0.0001))
    assert sorted(plain.actions.collect()) == sorted(split.actions.collect())
    assert sorted(plain.emails.collect()) == sorted(split.emails.collect())


def test_same_result_after_repartitioning(spark):
    inputs = read_inputs(spark, data_dir("sf0.01"))
    shuffled = inputs.with_(candidates=inputs.candidates.repartition(13), incidents=inputs.incidents.repartition(5))
    assert sorted(TriagePass(inputs).actions.collect()) == sorted(TriagePass(shuffled).actions.collect())


def test_laws_of_a_pass(spark):
    p = TriagePass(read_inputs(spark, data_dir("sf0.01")))
    actions = p.actions
    per = actions.groupBy("incident_id", "action").count()
    assert per.where("action in ('auto_close', 'call') and count > 1").count() == 0
    n = p.emails.count()
    assert n == p.warning_notes.count() == p.warning_stamps.count()
    assert p.incidents_next.count() == p.inputs.incidents.count()
    assert p.closures.count() == actions.where("action = 'auto_close'").count()


def test_payloads(spark):
    p = TriagePass(build(spark))
    calls = {r["incident_id"]: r for r in p.new_calls.collect()}
    g5 = calls[case_id("G5")]
    # V1: no responsible contact, so the primary one is used.
    assert g5["contact"]["id"] == "00000000-0000-4000-9000-000000000002"
    assert g5["title"] == "Contact needed about ticket: TK-G5"
    assert g5["incident"].asDict() == {"entity": "incident", "id": case_id("G5")}
    closure = p.closures.collect()[0]
    assert closure["note_subject"] == "*WEB* *TicketTriage* *AutoClose* *Support:agent*"
    assert closure["functional"]["id"] == "00000000-0000-4000-c000-000000000001"
    email = p.emails.collect()[0]
    assert email["from_party"][0].asDict() == {"entity": "user", "id": "00000000-0000-4000-b000-000000000001"}
    assert email["template_id"] == "00000000-0000-4000-c000-000000000003"
    act = [r for r in p.activations.collect() if r["incident_id"] == case_id("G4")][0]
    assert act["note_subject"] == "*service* *TicketTriage* *StaleComment* *Test Agent* *Support:agent*"


def test_no_support_user(spark):
    p = TriagePass(build(spark, support=False))
    # V3: subjects render the missing names as empty.
    act = [r for r in p.activations.collect() if r["incident_id"] == case_id("G4")][0]
    assert act["note_subject"].endswith("** *Support:*")
    # V4: a due warning fails, and the stored pass fails before writing.
    with pytest.raises(Exception):
        p.emails.collect()
    with pytest.raises(ValueError):
        p.check_before_write()


def test_missing_code_fails_only_when_needed(spark):
    p = TriagePass(build(spark, codes=False))
    assert p.activations.count() > 0
    with pytest.raises(Exception):
        p.closures.collect()


def test_null_ticket_number_leaves_prefix(spark):
    from pyspark.sql import functions as F

    inputs = build(spark)
    inc = inputs.incidents.withColumn("ticket_number", F.lit(None).cast("string"))
    calls = TriagePass(inputs.with_(incidents=inc)).new_calls.collect()
    assert calls and all(r["title"] == "Contact needed about ticket: " for r in calls)


def test_warning_overwrites_stamp(spark):
    from pyspark.sql import functions as F

    from ticketflow.config import DEFAULT_AS_OF

    inputs = build(spark)
    inc = inputs.incidents.withColumn("warned_at", F.lit(DEFAULT_AS_OF.replace(year=2028)))
    nxt = {r["incident_id"]: r for r in TriagePass(inputs.with_(incidents=inc)).incidents_next.collect()}
    assert nxt[case_id("G3")]["warned_at"].year == 2024


def test_empty_candidates(spark):
    inputs = build(spark)
    p = TriagePass(inputs.with_(candidates=inputs.candidates.limit(0)))
    for name, df in p.outputs().items():
        if name == "incidents_next":
            assert sorted(df.collect()) == sorted(inputs.incidents.collect())
        else:
            assert df.count() == 0, name


def test_snapshot_after_soft_close_and_activation(spark):
    p = TriagePass(build(spark))
    nxt = {r["incident_id"]: r for r in p.incidents_next.collect()}
    g18 = nxt[case_id("G18")]
    assert g18["state_internal"] == "Awaiting" and g18["warned_at"] is not None
    g1 = nxt[case_id("G1")]
    assert (g1["state_code"], g1["state_internal"], g1["status"]) == ("Resolved", "Closed", "ProblemSolved")
    assert g1["functional_id"] == "00000000-0000-4000-c000-000000000001"
