"""Candidate selection rules over the ticket snapshot.

Each rule picks active tickets (real id, lifecycle state exactly Active) by internal state,
priority and working-day age, and emits the label that routes them in a pass. Thresholds, states
and labels are parameters with the defaults the daily job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.config import TriageConfig
from ticketflow.functions.ids import is_real_id
from ticketflow.functions.workdays import WorkCalendar


@dataclass(frozen=True)
class SelectionRules:
    unconfirmed_days: int = 5
    warning_days: int = 4
    client_process_days: int = 10
    stale_comment_days: int = 3
    low_priorities: tuple[int, ...] = (3, 4)
    call_priorities: tuple[int, ...] = (1, 2)
    await_state: str = "AwaitClientCheck"
    client_process_state: str = "ClientProcess"
    in_progress_state: str = "InProgress"
    stale_comment_label: str = "StaleComment"


def aged_tickets(incidents: DataFrame, calendar: WorkCalendar, cfg: TriageConfig) -> DataFrame:
    """Active tickets with the working-day ages of ``state_since`` and ``last_comment_at``."""
    base = incidents.where(is_real_id(F.col("incident_id")) & (F.col("state_code") == F.lit(cfg.active_state_code)))
    return calendar.with_ages(base, {"state_age": "state_since", "comment_age": "last_comment_at"})


def _low_priority_waiting(rules: SelectionRules):
    return F.col("priority").isin(list(rules.low_priorities)) & (F.col("state_internal") == F.lit(rules.await_state))


def unconfirmed_rule(rules: SelectionRules, days: int | None = None):
    days = rules.unconfirmed_days if days is None else days
    return _low_priority_waiting(rules) & (F.col("state_age") > F.lit(days))


def warning_due_rule(rules: SelectionRules, days: int | None = None, close_days: int | None = None):
    days = rules.warning_days if days is None else days
    close_days = rules.unconfirmed_days if close_days is None else close_days
    not_warned = F.col("warned_at").isNull() | (F.col("warned_at") < F.col("state_since"))
    return (
        _low_priority_waiting(rules)
        & (F.col("state_age") > F.lit(days)) & (F.col("state_age") <= F.lit(close_days))
        & not_warned
    )


def client_process_rule(rules: SelectionRules, days: int | None = None):
    days = rules.client_process_days if days is None else days
    return (F.col("state_internal") == F.lit(rules.client_process_state)) & (F.col("state_age") > F.lit(days))


def stale_comment_rule(rules: SelectionRules, days: int | None = None):
    days = rules.stale_comment_days if days is None else days
    return (F.col("state_internal") == F.lit(rules.in_progress_state)) & (F.col("comment_age") > F.lit(days))


def call_wish(rules: SelectionRules):
    return F.coalesce(F.col("priority").isin(list(rules.call_priorities)), F.lit(False))


def select_by(aged: DataFrame, rule, label: str, with_flag=None) -> DataFrame:
    cols = [F.col("incident_id"), F.lit(label).alias("selection_type")]
    if with_flag is not None:
        cols.append(with_flag.alias("create_phone_call"))
    return aged.where(F.coalesce(rule, F.lit(False))).select(*cols)


def select_candidates(aged: DataFrame, cfg: TriageConfig, rules: SelectionRules) -> DataFrame:
    """All four rules in one scan: one row per (ticket, label) that a rule emits."""
    picks = [
        (client_process_rule(rules), cfg.close_label, F.lit(False)),
        (unconfirmed_rule(rules), cfg.soft_close_label, F.lit(False)),
        (warning_due_rule(rules), cfg.warn_label, F.lit(False)),
        (stale_comment_rule(rules), rules.stale_comment_label, call_wish(rules)),
    ]
    entries = F.array(
        *[
            F.when(F.coalesce(rule, F.lit(False)), F.struct(F.lit(label).alias("selection_type"), flag.alias("create_phone_call")))
            for rule, label, flag in picks
        ]
    )
    return (
        aged.select("incident_id", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .select("incident_id", "e.selection_type", "e.create_phone_call")
    )


def selection_limit_curve(aged: DataFrame, cfg: TriageConfig, rules: SelectionRules) -> DataFrame:
    """Tickets and calls that each rule yields at every day limit: selection_type, days, tickets, calls.

    One scan counts the tickets of each rule by age; sums from the oldest age down then give every limit at once. The
    curve ends with the first limit that selects nothing, so a rule without tickets has the row for 0 only.
    """
    any_age = -1
    picks = [
        (client_process_rule(rules, any_age), cfg.close_label, "state_age", F.lit(False)),
        (unconfirmed_rule(rules, any_age), cfg.soft_close_label, "state_age", F.lit(False)),
        (stale_comment_rule(rules, any_age), rules.stale_comment_label, "comment_age", call_wish(rules)),
    ]
    entries = F.array(*[F.when(F.coalesce(rule, F.lit(False)), F.struct(F.lit(label).alias("selection_type"), F.col(age).alias("age"), call.alias("call")))
                        for rule, label, age, call in picks])
    ages = (aged.select(F.inline(F.array_compact(entries))).groupBy("selection_type", "age")
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_if("call").alias("calls")))
    labels = aged.sparkSession.createDataFrame([(label,) for _, label, _, _ in picks], "selection_type string")
    oldest = labels.join(ages, "selection_type", "left").groupBy("selection_type").agg(F.coalesce(F.max("age"), F.lit(0)).alias("oldest"))
    days = oldest.select("selection_type", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("days"))
    # One row per rule and day, whatever the number of tickets.
    older = Window.partitionBy("selection_type").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, -1)
    counted = days.join(ages.withColumnRenamed("age", "days"), ["selection_type", "days"], "left")
    return counted.select("selection_type", "days", *[F.coalesce(F.sum(c).over(older), F.lit(0)).cast("long").alias(c) for c in ("tickets", "calls")])


def tickets_out_of_reach(aged: DataFrame, rules: SelectionRules) -> DataFrame:
    """Active tickets that no rule takes at any age: their state or priority fits none, or the time that a rule needs is missing.

    The warning rule needs no look of its own, since whatever it takes is later taken for soft closing.
    """
    any_age = -1
    reached = [F.coalesce(rule(rules, any_age), F.lit(False)) for rule in (client_process_rule, unconfirmed_rule, stale_comment_rule)]
    return aged.where(~(reached[0] | reached[1] | reached[2])).select(
        "incident_id", "ticket_number", "state_internal", "priority", "state_age", "comment_age")
