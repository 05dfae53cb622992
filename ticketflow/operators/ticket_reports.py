"""Reports on tickets, calls and a pass's outputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.config import NIL, TriageConfig
from ticketflow.functions.ids import is_real_id
from ticketflow.operators.skew import hot_keys, join_split_hot


def _usable(col: str) -> F.Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(NIL))


def contactless_active(incidents: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Active tickets with neither a usable responsible nor a usable primary contact."""
    return incidents.where(
        (F.col("state_code") == F.lit(cfg.active_state_code))
        & ~_usable("responsible_contact_id")
        & ~_usable("primary_contact_id")
    ).select("incident_id", "ticket_number", "priority")


def open_calls(phone_calls: DataFrame) -> DataFrame:
    return phone_calls.where((F.col("state") == F.lit("Open")) & is_real_id(F.col("phone_call_id")))


def calls_on_inactive(phone_calls: DataFrame, incidents: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Distinct open calls whose ticket is unknown or not active, to be cancelled."""
    calls = open_calls(phone_calls).select("phone_call_id", "incident_id").distinct()
    lookup = incidents.select("incident_id", "state_code", F.lit(True).alias("known"))
    hot = hot_keys(calls, "incident_id", cfg.hot_share, cfg.hot_min_rows)
    j = join_split_hot(calls, lookup, "incident_id", hot, "left")
    inactive = F.col("known").isNull() | ~F.coalesce(F.col("state_code") == F.lit(cfg.active_state_code), F.lit(False))
    return j.where(inactive).select("phone_call_id", "incident_id", "state_code")


def multiple_open_calls(phone_calls: DataFrame) -> DataFrame:
    """Tickets with two or more distinct open calls, and the earliest creation time among them."""
    return (
        open_calls(phone_calls)
        .groupBy("incident_id")
        .agg(F.count_distinct("phone_call_id").alias("open_calls"), F.min("created_at").alias("first_created_at"))
        .where(F.col("open_calls") >= 2)
    )


def duplicate_ticket_numbers(incidents: DataFrame) -> DataFrame:
    """Ticket numbers held by two or more tickets."""
    return (
        incidents.where(F.col("ticket_number").isNotNull())
        .groupBy("ticket_number").agg(F.count(F.lit(1)).alias("tickets"))
        .where(F.col("tickets") >= 2)
    )


def stale_warning_stamps(incidents: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Active tickets warned before they entered their current state."""
    return incidents.where(
        (F.col("state_code") == F.lit(cfg.active_state_code))
        & F.col("warned_at").isNotNull() & F.col("state_since").isNotNull()
        & (F.col("warned_at") < F.col("state_since"))
    ).select("incident_id", "warned_at", "state_since", "state_internal")


def actions_by_priority(actions: DataFrame, incidents: DataFrame) -> DataFrame:
    """Actions and distinct tickets per (action, ticket priority).

    Actions are first counted per (ticket, action), at most five rows per ticket, so the join with
    the ticket table is balanced however many actions one ticket has.
    """
    per_ticket = actions.groupBy("incident_id", "action").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_ticket.join(incidents.select("incident_id", "priority"), "incident_id")
        .groupBy("action", "priority")
        .agg(F.sum("n").cast("long").alias("actions"), F.count(F.lit(1)).alias("tickets"))
    )


def emails_per_contact(emails: DataFrame) -> DataFrame:
    """Warning emails and distinct tickets per recipient contact id (null when no contact)."""
    return (
        emails.select(F.col("to_party")[0]["id"].alias("contact_id"), "incident_id")
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("emails"), F.count_distinct("incident_id").alias("tickets"))
    )


def pass_action_counts(actions: DataFrame) -> DataFrame:
    """Actions and distinct tickets per (phase, action, label as given)."""
    return actions.groupBy("phase", "action", "selection_type").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("incident_id").alias("tickets")
    )


def open_calls_of_closed(phone_calls: DataFrame, decisions: DataFrame) -> DataFrame:
    """Open calls of tickets that a pass closes: phone_call_id, incident_id, ticket_number, close_seq.

    Calls without a real id can't be cancelled and are left out; repeated records of a call give one row. The pass's own
    new calls never qualify, since a ticket that it closes gets none.
    """
    closed = decisions.where("closed").select("incident_id", "ticket_number", "close_seq")
    calls = phone_calls.where((F.col("state") == "Open") & is_real_id(F.col("phone_call_id")))
    return (calls.select("phone_call_id", F.lower("incident_id").alias("incident_id")).distinct()
            .join(closed, "incident_id").select("phone_call_id", "incident_id", "ticket_number", "close_seq"))


def call_workload(phone_calls: DataFrame, assignments: DataFrame, as_of: datetime) -> DataFrame:
    """agent_id, open_calls, overdue, next_due_at: what each agent has to do at ``as_of``, and what nobody has (null).

    A call belongs to the agent of its latest assignment up to ``as_of``, of several at once the one with the greatest id. Repeated
    records of a call count once; a call without a due time is never overdue.
    """
    present = (assignments.where(F.col("assigned_at") <= F.lit(as_of)).groupBy("phone_call_id")
               .agg(F.max_by(F.struct("agent_id", "due_at"), F.struct("assigned_at", "assignment_id")).alias("a")))
    calls = open_calls(phone_calls).select("phone_call_id").distinct().join(present, "phone_call_id", "left")
    late = F.col("a.due_at") < F.lit(as_of)
    return calls.groupBy(F.col("a.agent_id").alias("agent_id")).agg(
        F.count(F.lit(1)).alias("open_calls"), F.count_if(late).alias("overdue"), F.min(F.when(~late, F.col("a.due_at"))).alias("next_due_at"))


def soft_closes_without_warning(rows: DataFrame, decisions: DataFrame, incidents: DataFrame, action_log: DataFrame) -> DataFrame:
    """Tickets that a pass soft-closes though their client wasn't warned since their state began: incident_id, seq,
    state_since, last_warned_at, contact_id. A warning is known from the ticket or from the ledger; without a
    known begin of the state, any will do."""
    closing = decisions.where("active and not closed and has_soft_close").select("incident_id")
    first = rows.where("phase = 2").groupBy("incident_id").agg(F.min("seq").alias("seq"))
    warned = action_log.where("action = 'warn'").groupBy("incident_id").agg(F.max("logged_at").alias("logged"))
    found = (incidents.join(closing, "incident_id").join(first, "incident_id").join(warned, "incident_id", "left")
             .withColumn("last_warned_at", F.greatest("warned_at", "logged")))
    return found.where("last_warned_at is null or last_warned_at < state_since").select(
        "incident_id", "seq", "state_since", "last_warned_at", F.coalesce("responsible_contact_id", "primary_contact_id").alias("contact_id"))


def stream_differences(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Tickets with an action that only one of two ledgers has, matched by position and phase.

    The stream acts on a row before it knows of a later close, so its extra actions are counted by kind: incident_id, close_seq,
    batch_actions, stream_actions, soft_closes, warnings, activations, calls.
    """
    columns = ["incident_id", "seq", "phase", "action"]
    both = (batch.select(*columns, F.lit(1).alias("b"), F.lit(0).alias("s")).unionByName(stream.select(*columns, F.lit(0).alias("b"), F.lit(1).alias("s")))
            .groupBy("incident_id", "seq", "phase").agg(F.max("action").alias("action"), F.sum("b").alias("b"), F.sum("s").alias("s")))
    extra = lambda action, name: F.count_if((F.col("action") == action) & (F.col("b") == 0)).alias(name)
    return (both.groupBy("incident_id").agg(
        F.min(F.when(F.col("action") == "auto_close", F.col("seq"))).alias("close_seq"), F.sum("b").alias("batch_actions"), F.sum("s").alias("stream_actions"),
        extra("soft_close", "soft_closes"), extra("warn", "warnings"), extra("activate", "activations"), extra("call", "calls"),
        F.bool_or(F.col("b") != F.col("s")).alias("differs")).where("differs").drop("differs"))
