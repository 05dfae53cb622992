"""Restored, undone and held-back passes, and fitted rules, against plain loops over small tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from conftest import data_dir
from ticketflow import jobs
from ticketflow.config import DEFAULT_AS_OF, TriageConfig
from ticketflow.operators.selection import SelectionRules
from ticketflow.operators.snapshot import SNAPSHOT_COLUMNS
from ticketflow.plans import recovery
from ticketflow.sources.tables import read_table
from ticketflow.workspace import exists

CFG, RULES = TriageConfig(), SelectionRules()


def replay(ticket: dict, actions: list, codes: dict) -> dict:
    """One ticket after its actions, one at a time."""
    sets = {"auto_close": (CFG.closed_state, CFG.close_comment), "soft_close": (CFG.closed_state, CFG.soft_close_comment),
            "activate": (CFG.awaiting_state, CFG.activate_comment)}
    for a in actions:
        if a.action in sets:
            state, ticket["last_comment"] = sets[a.action]
            ticket["last_comment_at"] = a.logged_at
            if ticket["state_internal"] != state:
                ticket["state_internal"], ticket["state_since"] = state, a.logged_at
        if a.action == "warn":
            ticket["warned_at"] = a.logged_at
        closed = a.action == "auto_close"
        ticket["state_code"] = CFG.resolved_state_code if closed else CFG.active_state_code
        values = (CFG.close_status, CFG.close_reason, CFG.close_problem_side, codes[CFG.close_functional], codes[CFG.close_subject])
        ticket |= dict(zip(("status", "close_reason", "problem_side", "functional_id", "subject_id"), values if closed else [None] * 5))
    return ticket


def test_a_replayed_backup_equals_the_actions_one_by_one(spark):
    folder, since = data_dir("odd"), datetime(2024, 1, 10, tzinfo=timezone.utc)
    log = read_table(spark, folder, "action_log")
    done = {}
    for a in log.distinct().where(log.logged_at > since).collect():
        done.setdefault(a.incident_id, []).append(a)
    codes = {(c.kind, c.name): c.id for c in read_table(spark, folder, "codes").collect()}
    want = {}
    for t in read_table(spark, folder, "incidents").collect():
        actions = sorted(done.get(t.incident_id, []), key=lambda a: (a.logged_at, a.run_id, a.phase, a.seq))
        want[t.incident_id] = replay(t.asDict(), actions, codes)
    restored = jobs.restore_tickets_from_backup(spark, folder, since)
    assert restored.columns == SNAPSHOT_COLUMNS
    got = {r.incident_id: r.asDict() for r in restored.collect()}
    assert got == want and any(len(a) > 1 for a in done.values())
    again = recovery.replayed_tickets(restored, log, read_table(spark, folder, "codes"), since, CFG)
    assert {r.incident_id: r.asDict() for r in again.collect()} == want


def test_an_undone_pass_leaves_only_the_next_one(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    rows = lambda df: {r.incident_id: r.asDict() for r in df.collect()}
    before = rows(read_table(spark, folder, "incidents"))
    undone = rows(jobs.undo_pass(spark, folder, root=root))
    runs = [p for p in tmp_path.iterdir() if (p / "incidents_next").exists()]
    first = next(p for p in runs if not (p / "selected_candidates").exists())
    second = next(p for p in runs if (p / "selected_candidates").exists())
    after_a, after_b = (rows(spark.read.parquet(str(p / "incidents_next"))) for p in (first, second))
    acted_a, acted_b = ({r.incident_id for r in spark.read.parquet(str(p / "actions")).collect()} for p in (first, second))
    assert undone.keys() == before.keys() and acted_a - acted_b and acted_b - acted_a
    assert all(undone[i] == before[i] for i in before.keys() - acted_b)
    assert all(undone[i] == after_b[i] for i in before.keys() - acted_a)
    assert any(after_a[i] != undone[i] for i in acted_a)
    assert rows(jobs.undo_pass(spark, folder, root=root)) == undone
    assert spark.read.parquet(f"{root}/undone/{first.name.split('=')[-1]}/calls_to_cancel").count() == spark.read.parquet(str(first / "new_calls")).count()


def test_an_unusual_pass_is_not_stored(spark, tmp_path):
    folder = data_dir("sf0.001")
    for factor, stored in ((0, False), (1e9, True)):
        root = f"{tmp_path}/{factor}"
        volumes = jobs.guarded_pass(spark, folder, factor, root).collect()
        assert len(volumes) == 5 and any(v.unusual for v in volumes) != stored
        assert any(exists(spark, str(p / "actions")) for p in (tmp_path / str(factor)).iterdir()) == stored


def test_no_other_limits_agree_better(spark, tmp_path):
    folder = data_dir("sf0.001")
    aged = [r for r in jobs._aged(spark, folder).collect()]
    listed = {}
    for c in read_table(spark, folder, "candidates").where("incident_id is not null").collect():
        listed.setdefault(c.selection_type, set()).add(c.incident_id.strip().lower())
    low = lambda t: t.priority in RULES.low_priorities and t.state_internal == RULES.await_state
    fresh = lambda t: t.warned_at is None or (t.state_since is not None and t.warned_at < t.state_since)
    takes = {CFG.close_label: lambda t: t.state_internal == RULES.client_process_state, CFG.soft_close_label: low,
             CFG.warn_label: lambda t: low(t) and fresh(t), RULES.stale_comment_label: lambda t: t.state_internal == RULES.in_progress_state}
    got = {r.selection_type: r for r in jobs.fit_selection_rules(spark, folder, root=str(tmp_path)).collect()}
    differing = spark.read.parquet(f"{tmp_path}/differences").groupBy("selection_type").count().collect()
    for label, takes_it in takes.items():
        on_list = {t.incident_id for t in aged} & listed.get(label, set())
        ages = {t.incident_id: t.comment_age if label == RULES.stale_comment_label else t.state_age for t in aged if takes_it(t)}
        ages = {i: a for i, a in ages.items() if a is not None}
        best, top = None, max(ages.values(), default=0)
        for days in range(top + 1):
            for end in range(days + 1, max(top, days + 1) + 1) if label == CFG.warn_label else [None]:
                chosen = {i for i, a in ages.items() if a > days and (end is None or a <= end)}
                either = len(chosen | on_list)
                found = (len(chosen & on_list) / either if either else 0.0, -days, -(end or 0), len(on_list), len(chosen), len(chosen & on_list))
                best = found if best is None or found[:3] > best[:3] else best
        r = got[label]
        assert (r.agreement, -r.days, -(r.close_days or 0), r.listed, r.selected, r.matched) == best
        assert sum(d["count"] for d in differing if d.selection_type == label) == r.listed + r.selected - 2 * r.matched


def test_tickets_out_of_reach_stay_so(spark):
    folder = data_dir("sf0.01")
    found = {r.incident_id for r in jobs.tickets_no_rule_reaches(spark, folder).collect()}
    late = DEFAULT_AS_OF + timedelta(days=3650)
    aged = jobs._aged(spark, folder, late)
    picked = {r.incident_id for r in jobs.select_all(aged, CFG, RULES).collect()}
    assert found and found == {r.incident_id for r in aged.collect()} - picked
