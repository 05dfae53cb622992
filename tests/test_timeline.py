"""Events of a ticket that is spread over many blocks, against plain loops. The ledger is made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketflow import jobs
from ticketflow.operators import timeline


@pytest.fixture(scope="module")
def ledger():
    pick, start, out = random.Random(2), datetime(2024, 1, 1), []
    for seq in range(900):
        ticket = "hot" if seq % 3 else f"t{pick.randrange(40)}"
        action = pick.choice(["auto_close", "soft_close", "activate", "activate", "warn", "call"])
        run = pick.choice(["r1", "r2", "r2", "r3"]) if seq % 200 > 60 else "r4"
        out.append((run, seq, ticket, pick.randint(1, 5), action, start + timedelta(minutes=seq // 2 + pick.randint(0, 3))))
    return out + out[:50]


@pytest.mark.parametrize("block", [timeline.BLOCK, 7])
def test_histories_equal_plain_loops(spark, monkeypatch, tmp_path, ledger, block):
    monkeypatch.setattr(timeline, "BLOCK", block)
    log = spark.createDataFrame(ledger, "run_id string, seq long, incident_id string, phase int, action string, logged_at timestamp")
    periods, last = [], {}
    settings = {(t, at): (run, phase, seq, action) for run, seq, t, phase, action, at in sorted(ledger, key=lambda r: (r[0], r[3], r[1])) if action in timeline.STATES}
    for (ticket, at), (run, _, _, action) in sorted(settings.items(), key=lambda s: s[0]):
        state = timeline.STATES[action]
        if last.get(ticket, (None,))[0] != state:
            if ticket in last:
                last[ticket][1][3] = at
            last[ticket] = (state, [ticket, state, at, None, run])
            periods.append(last[ticket][1])
    found = timeline.ticket_state_history(log, str(tmp_path / "a")).collect()
    assert sorted(map(str, (list(r) for r in found))) == sorted(map(str, periods)) and len(periods) > 100

    closes, want = {}, {}
    for run, _, ticket, _, action, at in ledger:
        if action == "auto_close":
            closes[run, ticket] = min(at, closes.get((run, ticket), at))
    for (run, ticket), at in closes.items():
        later = [r[5] for r in ledger if r[2] == ticket and r[0] != run and r[5] > at]
        want.setdefault(run, []).append((min(later) - at).total_seconds() / 86400 if later else None)
    for r in timeline.reopened_after_auto_close(log, str(tmp_path / "b")).collect():
        back = [d for d in want[r.run_id] if d is not None]
        assert (r.closed, r.reopened, r.share) == (len(want[r.run_id]), len(back), len(back) / len(want[r.run_id]))
        assert r.mean_days == pytest.approx(sum(back) / len(back))


def test_the_curve_meets_every_rule_at_its_limit(spark):
    folder = data_dir("sf0.01")
    curve = {(r.selection_type, r.days): (r.tickets, r.calls) for r in jobs.selection_limit_curve(spark, folder).collect()}
    for job, limits in ((jobs.select_client_process, (0, 10)), (jobs.select_unconfirmed, (2, 5)), (jobs.select_stale_comments, (3, 8))):
        for days in limits:
            rows = job(spark, folder, days=days)
            label = rows.first().selection_type
            calls = rows.where("create_phone_call").count() if "create_phone_call" in rows.columns else 0
            assert curve[label, days] == (rows.count(), calls)
