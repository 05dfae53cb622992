"""Declared schemas of the input and output tables; inputs are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, B, T, D = StringType(), IntegerType(), LongType(), BooleanType(), TimestampType(), DateType()

# A typed reference to another record: entity name plus id.
REF = _schema(("entity", S), ("id", S))
REF_LIST = ArrayType(REF)

CANDIDATES = _schema(
    ("seq", L), ("incident_id", S), ("selection_type", S), ("create_phone_call", B), ("selected_at", T)
)
INCIDENTS = _schema(
    ("incident_id", S), ("ticket_number", S), ("state_code", S), ("state_internal", S),
    ("priority", I), ("responsible_contact_id", S), ("primary_contact_id", S),
    ("state_since", T), ("last_comment_at", T), ("warned_at", T), ("last_comment", S),
    ("status", S), ("close_reason", S), ("problem_side", S), ("functional_id", S), ("subject_id", S),
)
PHONE_CALLS = _schema(("phone_call_id", S), ("incident_id", S), ("state", S), ("created_at", T))
CALL_ASSIGNMENTS = _schema(("assignment_id", L), ("phone_call_id", S), ("agent_id", S), ("assigned_at", T), ("due_at", T))
ACTION_LOG = _schema(
    ("run_id", S), ("seq", L), ("incident_id", S), ("phase", I), ("action", S),
    ("selection_type", S), ("logged_at", T), ("received_at", T),
)
SUPPORT_USER = _schema(("user_id", S), ("full_name", S), ("nick_name", S))
CODES = _schema(("kind", S), ("name", S), ("id", S))
HOLIDAYS = _schema(("day", D))

INPUTS = {
    "candidates": CANDIDATES,
    "incidents": INCIDENTS,
    "phone_calls": PHONE_CALLS,
    "call_assignments": CALL_ASSIGNMENTS,
    "action_log": ACTION_LOG,
    "support_user": SUPPORT_USER,
    "codes": CODES,
    "holidays": HOLIDAYS,
}

ACTIONS = _schema(("seq", L), ("incident_id", S), ("phase", I), ("action", S), ("selection_type", S))
