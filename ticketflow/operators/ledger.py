"""Reports over the action ledger of earlier passes.

The ledger feed redelivers some rows as exact copies and delivers some late; every report first
collapses copies (``distinct_ledger``) and keeps late rows. All reports are grouped aggregations
with partial aggregation before the shuffle, so a ticket present in many passes costs no more than
others, except the per-ticket timeline, whose output is the list itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.workdays import utc_date
from ticketflow.operators.skew import hot_keys, join_split_hot

LEDGER_KEY = ["run_id", "seq", "action"]


def distinct_ledger(action_log: DataFrame) -> DataFrame:
    """One row per recorded action; copies identical in all columns collapse."""
    return action_log.distinct()


def daily_action_trend(action_log: DataFrame) -> DataFrame:
    """Per UTC day and action: distinct rows, distinct tickets and the share of the day's rows."""
    per = (
        distinct_ledger(action_log)
        .withColumn("day", utc_date(F.col("logged_at")))
        .groupBy("day", "action")
        .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("incident_id").alias("tickets"))
    )
    per_day = per.groupBy("day").agg(F.sum("actions").alias("__day_rows"))
    return per.join(per_day, "day").select(
        "day", "action", "actions", "tickets", (F.col("actions") / F.col("__day_rows")).alias("share")
    )


def late_rows(action_log: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Distinct rows received more than ``threshold_seconds`` after they were logged."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("logged_at")
    return (
        distinct_ledger(action_log)
        .where(delay_us > F.lit(threshold_seconds * 1_000_000))
        .select("run_id", "seq", "action", "incident_id", F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"))
    )


def warning_history(action_log: DataFrame) -> DataFrame:
    """Per warned ticket: distinct warning runs, first and last warning time."""
    return (
        distinct_ledger(action_log)
        .where(F.col("action") == "warn")
        .groupBy("incident_id")
        .agg(
            F.count_distinct("run_id").alias("warnings"),
            F.min("logged_at").alias("first_warned_at"),
            F.max("logged_at").alias("last_warned_at"),
        )
    )


def repeat_warnings(action_log: DataFrame, incidents: DataFrame, min_warnings: int = 3, active: str = "Active") -> DataFrame:
    """Tickets warned in at least ``min_warnings`` runs, never closed, and still active if known."""
    per = (
        distinct_ledger(action_log)
        .groupBy("incident_id")
        .agg(
            F.count_distinct(F.when(F.col("action") == "warn", F.col("run_id"))).alias("warnings"),
            F.bool_or(F.col("action").isin("auto_close", "soft_close")).alias("__closed"),
        )
        .where((F.col("warnings") >= min_warnings) & ~F.col("__closed"))
    )
    tickets = incidents.select("incident_id", "ticket_number", "state_code", F.lit(True).alias("__known"))
    return (
        per.join(tickets, "incident_id", "left")
        .where(F.col("__known").isNull() | (F.col("state_code") == F.lit(active)))
        .select("incident_id", "warnings", "ticket_number")
    )


def incident_action_timeline(action_log: DataFrame) -> DataFrame:
    """Per ticket: its action names in (logged_at, run_id, seq, phase) order, passes, last action."""
    entry = F.struct("logged_at", "run_id", "seq", "phase", "action")
    return (
        distinct_ledger(action_log)
        .groupBy("incident_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("__h"), F.count_distinct("run_id").alias("passes"))
        .select(
            "incident_id",
            F.transform("__h", lambda e: e["action"]).alias("actions"),
            "passes",
            F.element_at("__h", -1)["action"].alias("last_action"),
        )
    )


def close_after_warning(action_log: DataFrame, hot_share: float = 0.001, hot_min_rows: int = 10_000) -> DataFrame:
    """Per ticket with a warning and a later close: first warning, first close after it, hours.

    Close rows meet the per-ticket first warning in a join whose hot tickets go by broadcast.
    """
    d = distinct_ledger(action_log)
    first_warn = d.where(F.col("action") == "warn").groupBy("incident_id").agg(
        F.min("logged_at").alias("first_warned_at")
    )
    closes = d.where(F.col("action").isin("auto_close", "soft_close")).select("incident_id", "logged_at")
    hot = hot_keys(closes, "incident_id", hot_share, hot_min_rows)
    return (
        join_split_hot(closes, first_warn, "incident_id", hot)
        .where(F.col("logged_at") >= F.col("first_warned_at"))
        .groupBy("incident_id", "first_warned_at")
        .agg(F.min("logged_at").alias("closed_at"))
        .select(
            "incident_id", "first_warned_at", "closed_at",
            ((F.unix_micros("closed_at") - F.unix_micros("first_warned_at")) / F.lit(3_600_000_000.0)).alias("hours"),
        )
    )


def run_summary(action_log: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """One line per run: distinct rows, tickets, first and last log time, late rows, copies."""
    raw = action_log.groupBy("run_id").agg(F.count(F.lit(1)).alias("__raw"))
    late = (F.unix_micros("received_at") - F.unix_micros("logged_at")) > F.lit(late_seconds * 1_000_000)
    per = distinct_ledger(action_log).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("incident_id").alias("tickets"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )
    return per.join(raw, "run_id").select(
        "run_id", "actions", "tickets", "first_logged_at", "last_logged_at", "late_rows",
        (F.col("__raw") - F.col("actions")).alias("copies"),
    )


def latest_run_id(action_log: DataFrame) -> str | None:
    return action_log.select(F.max("run_id")).collect()[0][0]


def run_actions(action_log: DataFrame, run_id: str) -> DataFrame:
    """Distinct (seq, action) pairs the ledger records for one run (copies and late rows once)."""
    return action_log.where(F.col("run_id") == F.lit(run_id)).select("seq", "action", "incident_id").distinct()


def reconcile(expected: DataFrame, action_log: DataFrame, run_id: str) -> DataFrame:
    """Actions expected but not recorded ('missing') and recorded but not expected ('unexpected')."""
    exp = expected.select("seq", "action", "incident_id")
    rec = run_actions(action_log, run_id)
    missing = exp.join(rec.select("seq", "action"), ["seq", "action"], "left_anti").select(
        F.lit("missing").alias("side"), "seq", "action", "incident_id"
    )
    unexpected = rec.join(exp.select("seq", "action"), ["seq", "action"], "left_anti").select(
        F.lit("unexpected").alias("side"), "seq", "action", "incident_id"
    )
    return missing.unionByName(unexpected)


def not_yet_recorded(expected: DataFrame, action_log: DataFrame, run_id: str) -> DataFrame:
    """Expected actions whose (seq, action) the ledger does not record for the run."""
    done = run_actions(action_log, run_id).select("seq", "action")
    return expected.join(done, ["seq", "action"], "left_anti").select(*expected.columns)


def ledger_rows(actions: DataFrame, run_id: str, at) -> DataFrame:
    """Actions of a pass as ledger rows logged and received at ``at``."""
    return actions.select(
        F.lit(run_id).alias("run_id"), "seq", "incident_id", F.col("phase").cast("int").alias("phase"),
        "action", "selection_type", F.lit(at).alias("logged_at"), F.lit(at).alias("received_at"),
    )


def approx_daily_tickets(action_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of ``logged_at``: an estimate of the distinct tickets acted on (HyperLogLog++)."""
    return (
        action_log.groupBy(utc_date(F.col("logged_at")).alias("day"))
        .agg(F.approx_count_distinct("incident_id", rsd).alias("tickets"))
    )
