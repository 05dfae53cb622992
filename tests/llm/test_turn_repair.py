"""Repair of conversations against a search over all edits, on short conversations made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from ticketflow.llm import turn_repair as R


def search(turns):
    """Least (cost, audit, repaired turns) by trying edits in order of cost. turns: role, text, fault."""
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if not re.fullmatch(r"s?(ua)*u?", initials) or any(not role for role, _ in out):
            continue
        if at == len(turns):
            if re.fullmatch(r"(s?(ua)+)?", initials):
                return cost, audit, list(out)
        else:
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 2, audit + "R", at + 1, (*out, (new, text))))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (new, ""))))


def plain(rows):
    """The report's row for one conversation."""
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest())
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=order)
    seen, turns = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for role, _, _ in turns]
    wrong = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, out = search(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    faults = [f for _, _, f in turns]
    return (gaps, *[faults.count(f) for f in R.FAULTS], wrong, cost, audit, digest), out


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(6)
    texts = ["Yes.", "Why?", "Well", "Ok!", "", " \n", "é…", None, "a:b. \t"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    made = {None: [(0, "user", "Hi."), (0, "user", "Hi.")], 7: [(None, "assistant", "Ok!")], 8: [(3, "system", "Be kind.")]}
    for i in range(10, 130):
        made[i] = [(pick.choice((t, t, t, t + 1, None)), pick.choice(roles) if pick.random() < 0.4 else ("user", "assistant")[t % 2],
                    pick.choice(texts) if pick.random() < 0.5 else f"Turn {t}.") for t in range(pick.randint(1, 6))]
    return made


@pytest.mark.parametrize("stretch", [R.STRETCH, 2])
def test_repairs_equal_a_full_search(spark, monkeypatch, conversations, stretch):
    monkeypatch.setattr(R, "STRETCH", stretch)
    rows = [(c, *r, 1, "x") for c, turns in conversations.items() for r in turns]
    repair = R.Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n int, conversation string"))
    want = {c: plain(turns) for c, turns in conversations.items()}
    assert {r[0]: tuple(r)[1:] for r in repair.report().collect()} == {c: row for c, (row, _) in want.items()}
    if stretch == R.STRETCH:
        return
    got = {}
    for r in sorted(repair.repaired().collect(), key=lambda r: r.turn):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {c: out for c, (_, out) in want.items() if out}


def test_a_long_conversation_is_split(spark, monkeypatch):
    monkeypatch.setattr(R, "STRETCH", 64)
    rows = spark.range(3001).selectExpr("5L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                        "if(id % 500 = 7, '', concat('Turn ', id, '.')) as text")
    row = R.Repair(rows).report().collect()[0]
    assert (row.blank, row.truncated, row.illegal, row.gaps) == (6, 0, 0, 0)
    # Each blank turn goes and leaves two user turns side by side; the last turn lacks an answer.
    assert len(row.audit.replace("I", "")) == 3001 and row.audit.count("D") >= 6
    assert row.cost == 3 * row.audit.count("D") + 2 * row.audit.count("I") + 2 * row.audit.count("R")


def test_no_rows(spark):
    rows = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    repair = R.Repair(rows)
    assert repair.report().count() == 0 and repair.repaired().count() == 0
