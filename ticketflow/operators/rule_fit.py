"""The day limits with which the selection rules come closest to a delivered candidate list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.config import TriageConfig
from ticketflow.functions.ids import normalize_id
from ticketflow.operators.selection import (
    SelectionRules, client_process_rule, stale_comment_rule, unconfirmed_rule, warning_due_rule,
)

ANY_AGE, NO_END = -1, 1 << 30


def rule_entries(aged: DataFrame, candidates: DataFrame, cfg: TriageConfig, rules: SelectionRules) -> DataFrame:
    """incident_id, selection_type, age, listed: a row for each rule that could take an active ticket or whose label the list
    gives it. ``age`` is what the rule's limits are compared with, null if no limit would let the rule take the ticket."""
    picks = [
        (cfg.close_label, client_process_rule(rules, ANY_AGE), "state_age"),
        (cfg.soft_close_label, unconfirmed_rule(rules, ANY_AGE), "state_age"),
        (cfg.warn_label, warning_due_rule(rules, ANY_AGE, NO_END), "state_age"),
        (rules.stale_comment_label, stale_comment_rule(rules, ANY_AGE), "comment_age"),
    ]
    labels = [label for label, _, _ in picks]
    listed = (candidates.where(F.col("selection_type").isin(labels)).groupBy(normalize_id(F.col("incident_id")).alias("incident_id"))
              .agg(F.collect_set("selection_type").alias("labels")))  # four labels at most
    entries = F.array(*[F.struct(F.lit(label).alias("selection_type"), F.when(rule, F.col(age)).alias("age"),
                                 F.coalesce(F.array_contains("labels", label), F.lit(False)).alias("listed")) for label, rule, age in picks])
    return (aged.join(listed, "incident_id", "left").select("incident_id", F.inline(entries))
            .where("age is not null or listed"))


def fitted_limits(entries: DataFrame, cfg: TriageConfig, rules: SelectionRules) -> DataFrame:
    """One row per rule: selection_type, days, close_days, listed, selected, matched, agreement.

    ``agreement`` is the number of tickets that both list and rule have, divided by those that either has. The limits with the
    greatest one are given, of ties the least. Tickets are counted by age once; everything else works on one row per day.
    """
    names = F.array(*map(F.lit, (cfg.close_label, cfg.soft_close_label, cfg.warn_label, rules.stale_comment_label)))
    labels = entries.sparkSession.range(1).select(F.explode(names).alias("selection_type"))
    ages = entries.groupBy("selection_type", "age").agg(F.count(F.lit(1)).alias("tickets"), F.count_if("listed").alias("both"))
    totals = labels.join(ages, "selection_type", "left").groupBy("selection_type").agg(
        F.coalesce(F.sum("both"), F.lit(0)).alias("listed"), F.coalesce(F.max("age"), F.lit(0)).alias("oldest"))
    days = totals.select("*", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("days"))
    older = Window.partitionBy("selection_type").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, -1)
    curve = (days.join(ages.withColumnRenamed("age", "days"), ["selection_type", "days"], "left")
             .select("selection_type", "days", "listed", "oldest", *[F.coalesce(F.sum(c).over(older), F.lit(0)).alias(c) for c in ("tickets", "both")]))
    # A warning also has an end: what is older than ``days`` without what is older than ``close_days``.
    warns = F.col("selection_type") == cfg.warn_label
    ends = F.when(warns, F.sequence(F.col("days") + 1, F.greatest(F.col("oldest"), F.col("days") + 1)))
    beyond = curve.where(warns).select("selection_type", F.col("days").alias("close_days"), F.col("tickets").alias("late"), F.col("both").alias("late_both"))
    limits = (curve.withColumn("close_days", F.explode_outer(ends)).join(beyond, ["selection_type", "close_days"], "left")
              .withColumn("selected", F.col("tickets") - F.coalesce("late", F.lit(0))).withColumn("matched", F.col("both") - F.coalesce("late_both", F.lit(0))))
    either = F.col("listed") + F.col("selected") - F.col("matched")
    agreement = F.when(either > 0, F.col("matched") / either).otherwise(0.0)
    best = limits.groupBy("selection_type").agg(
        F.max(F.struct(agreement.alias("agreement"), (-F.col("days")).alias("d"), (-F.col("close_days")).alias("c"), "listed", "selected", "matched")).alias("b"))
    return best.select("selection_type", (-F.col("b.d")).cast("int").alias("days"), (-F.col("b.c")).cast("int").alias("close_days"),
                       "b.listed", "b.selected", "b.matched", "b.agreement")


def differing_tickets(entries: DataFrame, limits: DataFrame) -> DataFrame:
    """incident_id, selection_type, listed, selected: the tickets on which the list and the fitted rule differ."""
    chosen = entries.join(F.broadcast(limits.select("selection_type", "days", "close_days")), "selection_type")  # four rows
    selected = F.coalesce((F.col("age") > F.col("days")) & (F.col("close_days").isNull() | (F.col("age") <= F.col("close_days"))), F.lit(False))
    return chosen.select("incident_id", "selection_type", "listed", selected.alias("selected")).where("listed != selected")
