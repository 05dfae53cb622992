"""A row-at-a-time model of the triage rules, for comparing with the Spark jobs on small inputs."""

from __future__ import annotations

NIL = "00000000-0000-0000-0000-000000000000"
PHASES = {
    "BusinessProcessClient": 1,
    "ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays": 2,
    "ThirdOrFourthPriorityAwaitClientCheckMoreFourDays": 3,
}
NAMES = {1: "auto_close", 2: "soft_close", 3: "warn", 4: "activate", 5: "call"}


def phase_of(label):
    if label is None or label == "":
        return None
    return PHASES.get(label, 4)


def norm(i):
    return None if i is None else i.strip().lower()


def _called(phone_calls):
    return {norm(c["incident_id"]) for c in phone_calls if c["phone_call_id"] not in (None, NIL) and c["incident_id"]}


def batch_actions(candidates, incidents, phone_calls):
    """Phases one after another, each over the list in seq order."""
    state = {i["incident_id"]: i["state_code"] for i in incidents}
    called = _called(phone_calls)
    rows = sorted(candidates, key=lambda r: r["seq"])
    out = []

    def ok(i):
        return i is not None and i != NIL and state.get(i) == "Active"

    for phase in (1, 2, 3, 4):
        for r in rows:
            if phase_of(r["selection_type"]) != phase:
                continue
            i = norm(r["incident_id"])
            if ok(i):
                out.append((r["seq"], i, phase, NAMES[phase], r["selection_type"]))
                if phase == 1:
                    state[i] = "Resolved"
    for r in rows:
        if phase_of(r["selection_type"]) == 4 and r["create_phone_call"]:
            i = norm(r["incident_id"])
            if i is None or i == NIL or i in called or not ok(i):
                continue
            out.append((r["seq"], i, 5, "call", r["selection_type"]))
            called.add(i)
    return sorted(out)


def stream_actions(candidates, incidents, phone_calls):
    """Rows taken one at a time in seq order, each decided against the state left so far."""
    state = {i["incident_id"]: i["state_code"] for i in incidents}
    called = _called(phone_calls)
    out = []
    for r in sorted(candidates, key=lambda r: r["seq"]):
        phase = phase_of(r["selection_type"])
        i = norm(r["incident_id"])
        if phase is None or i is None or i == NIL or state.get(i) != "Active":
            continue
        out.append((r["seq"], i, phase, NAMES[phase], r["selection_type"]))
        if phase == 1:
            state[i] = "Resolved"
        if phase == 4 and r["create_phone_call"] and i not in called:
            out.append((r["seq"], i, 5, "call", r["selection_type"]))
            called.add(i)
    return sorted(out)
