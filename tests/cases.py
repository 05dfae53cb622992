"""Hand-written one-ticket cases: every routing rule and guard of a pass.

All ids, names and texts below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from ticketflow import schemas
from ticketflow.sources.tables import TriageInputs

NIL = "00000000-0000-0000-0000-000000000000"
CLOSE, FIVE, FOUR = (
    "BusinessProcessClient",
    "ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays",
    "ThirdOrFourthPriorityAwaitClientCheckMoreFourDays",
)
OTHER = "StaleComment"
T0 = datetime(2024, 2, 1, 9, 0, 0)

# case: (incident state or None for missing, existing call id or "none", [(label, flag)], expected actions)
CASES = {
    "G1": ("Active", "none", [(CLOSE, None)], ["auto_close"]),
    "G2": ("Active", "none", [(FIVE, None)], ["soft_close"]),
    "G3": ("Active", "none", [(FOUR, False)], ["warn"]),
    "G4": ("Active", "none", [(OTHER, None)], ["activate"]),
    "G5": ("Active", "none", [(OTHER, True)], ["activate", "call"]),
    "G6": ("Active", "valid", [(OTHER, True)], ["activate"]),
    "G7": ("Active", "nil", [(OTHER, True)], ["activate", "call"]),
    "G8": ("Active", "null", [(OTHER, True)], ["activate", "call"]),
    "G9": ("Active", "none", [(FOUR, True)], ["warn"]),
    "G10": ("Active", "none", [(None, True), ("", True)], []),
    "G11": ("Active", "none", [(" ", None), ("businessprocessclient", False)], ["activate", "activate"]),
    "G12": ("Resolved", "none", [(CLOSE, None), (FIVE, None), (FOUR, None), (OTHER, True)], []),
    "G13": ("NULLSTATE", "none", [(OTHER, True)], []),
    "G14": (None, "none", [(OTHER, True)], []),
    "G17": ("Active", "none", [(OTHER, True), (FOUR, None), (CLOSE, None), (CLOSE, None)], ["auto_close"]),
    "G18": ("Active", "none", [(OTHER, None), (FOUR, None), (FIVE, None)], ["soft_close", "warn", "activate"]),
    "G19": ("Active", "none", [(FOUR, None), (FOUR, None)], ["warn", "warn"]),
    "G20": ("Active", "none", [(OTHER, True), (OTHER, True)], ["activate", "activate", "call"]),
    "G21": ("active", "none", [(OTHER, True)], []),
}


def case_id(name: str) -> str:
    return f"00000000-0000-4000-8000-{int(name[1:]):012d}"


def build(spark: SparkSession, support=True, codes=True):
    """The cases as input DataFrames, plus G15/G16 (NIL and null candidate ids)."""
    incidents, calls, cands = [], [], []
    seq = 0
    for name, (state, call, rows, _) in CASES.items():
        iid = case_id(name)
        if state is not None:
            incidents.append((
                iid, f"TK-{name}", None if state == "NULLSTATE" else state, "AwaitClientCheck", 3,
                "00000000-0000-4000-9000-000000000001" if name != "G5" else None,
                "00000000-0000-4000-9000-000000000002", T0, T0, None, None, None, None, None, None, None,
            ))
        if call != "none":
            cid = {"valid": "00000000-0000-4000-a000-000000000001", "nil": NIL, "null": None}[call]
            calls.append((cid, iid, "Open", T0))
        for label, flag in rows:
            # Upper-case ids must be normalized before lookup.
            shown = iid.upper() if seq % 2 else iid
            cands.append((seq, shown, label, flag, T0))
            seq += 1
    for bad in (NIL, None):
        cands.append((seq, bad, OTHER, True, T0))
        seq += 1
    support_rows = [("00000000-0000-4000-b000-000000000001", "Test Agent", "agent")] if support else []
    code_rows = [
        ("functional", "BusinessProcess", "00000000-0000-4000-c000-000000000001"),
        ("subject", "BusinessProcesses", "00000000-0000-4000-c000-000000000002"),
        ("email_template", "ClosingWarning", "00000000-0000-4000-c000-000000000003"),
    ] if codes else []
    return TriageInputs(
        candidates=spark.createDataFrame(cands, schemas.CANDIDATES),
        incidents=spark.createDataFrame(incidents, schemas.INCIDENTS),
        phone_calls=spark.createDataFrame(calls, schemas.PHONE_CALLS),
        support_user=spark.createDataFrame(support_rows, schemas.SUPPORT_USER),
        codes=spark.createDataFrame(code_rows, schemas.CODES),
    )
