"""The daily job: select candidates from the ticket snapshot, then triage them.

``backfill`` replays the job over a range of working days, each day starting from the snapshot and
call list the previous day stored, so the replay resumes from the last completed day after a stop.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.config import TriageConfig
from ticketflow.functions.workdays import WorkCalendar, as_of_date
from ticketflow.operators.ordering import number_rows, number_rows_stored
from ticketflow.operators.selection import SelectionRules, aged_tickets, select_candidates
from ticketflow.plans.store import is_complete, run_folder, stored_table, write_pass
from ticketflow.plans.triage import TriagePass
from ticketflow.sources.tables import TriageInputs
from ticketflow.workspace import PACKED


def run_id_for(as_of: datetime) -> str:
    return "run-" + as_of.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def numbered_candidates(selected: DataFrame, as_of: datetime, stage_path: str | None = None) -> DataFrame:
    """The selected list as candidate rows: seq 0, 1, ... in (incident_id, selection_type) order."""
    order = ["incident_id", "selection_type"]
    if stage_path is None:
        numbered = number_rows(selected, order)
    else:
        numbered = number_rows_stored(selected, order, stage_path)
    return numbered.select(
        "seq", "incident_id", "selection_type", "create_phone_call", F.lit(as_of).alias("selected_at")
    )


def select_list(
    incidents: DataFrame, holidays: DataFrame, as_of: datetime, cfg: TriageConfig, rules: SelectionRules,
    stage_path: str | None = None,
) -> DataFrame:
    aged = aged_tickets(incidents, WorkCalendar(holidays, as_of), cfg)
    return numbered_candidates(select_candidates(aged, cfg, rules), as_of, stage_path)


def select_and_triage(
    spark: SparkSession,
    incidents: DataFrame,
    holidays: DataFrame,
    phone_calls: DataFrame,
    support_user: DataFrame,
    codes: DataFrame,
    as_of: datetime,
    root: str,
    cfg: TriageConfig | None = None,
    rules: SelectionRules | None = None,
) -> TriagePass:
    """Select, store the list, triage it and store every output; returns the stored pass."""
    cfg = cfg or TriageConfig()
    rules = rules or SelectionRules()
    run_id = run_id_for(as_of)
    run_dir = run_folder(root, run_id)
    list_path = f"{run_dir}/selected_candidates"
    if not is_complete(spark, run_dir):
        stage = f"{run_dir}/_work/selected_ranked"
        select_list(incidents, holidays, as_of, cfg, rules, stage).write.mode("overwrite").parquet(list_path, compression=PACKED)
    candidates = spark.read.schema(schemas.CANDIDATES).parquet(list_path)
    inputs = TriageInputs(candidates, incidents, phone_calls, support_user, codes)
    p = TriagePass(inputs, cfg, as_of, run_id)
    write_pass(spark, p, root)
    return p


def working_days(holidays: DataFrame, start: date, end: date) -> list[date]:
    """Monday-Friday dates in ``[start, end]`` that are not holidays (one row per day fetched)."""
    off = {
        r["day"]
        for r in holidays.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
        .select("day").distinct().collect()
    }
    days, d = [], start
    while d <= end:
        if d.weekday() < 5 and d not in off:
            days.append(d)
        d += timedelta(days=1)
    return days


def new_calls_as_phone_calls(new_calls: DataFrame, as_of: datetime) -> DataFrame:
    return new_calls.select(
        "phone_call_id", "incident_id", F.lit("Open").alias("state"), F.lit(as_of).alias("created_at")
    )


def backfill(
    spark: SparkSession,
    incidents: DataFrame,
    holidays: DataFrame,
    phone_calls: DataFrame,
    support_user: DataFrame,
    codes: DataFrame,
    start: date,
    end: date,
    root: str,
    run_hour: int = 6,
    cfg: TriageConfig | None = None,
    rules: SelectionRules | None = None,
) -> DataFrame:
    """Run the daily job for each working day in order; actions of all days with ``run_day``.

    Each day reads the snapshot and call list the previous day stored; a completed day is not
    run again, so a stopped backfill resumes where it stopped.
    """
    snapshot, calls = incidents, phone_calls
    results = []
    for day in working_days(holidays, start, end):
        as_of = datetime.combine(day, time(run_hour), tzinfo=timezone.utc)
        p = select_and_triage(spark, snapshot, holidays, calls, support_user, codes, as_of, root, cfg, rules)
        snapshot = stored_table(spark, root, p.run_id, "incidents_next")
        calls = calls.unionByName(
            new_calls_as_phone_calls(stored_table(spark, root, p.run_id, "new_calls"), as_of)
        )
        results.append(stored_table(spark, root, p.run_id, "actions").select(F.lit(day).alias("run_day"), "*"))
    if not results:
        return spark.createDataFrame([], "run_day date").join(
            spark.createDataFrame([], schemas.ACTIONS), how="cross"
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def next_working_day(holidays: DataFrame, after: date) -> date:
    # n + 1 weeks have more weekdays than n holidays can take.
    ahead = holidays.where(F.col("day") > F.lit(after)).select("day").distinct().count()
    return working_days(holidays, after + timedelta(days=1), after + timedelta(weeks=ahead + 1))[0]


def upcoming_soft_closes(
    incidents: DataFrame, holidays: DataFrame, as_of: datetime, cfg: TriageConfig, rules: SelectionRules
) -> DataFrame:
    """Tickets due for soft closing on the next working day but not today."""
    due_on = next_working_day(holidays, as_of_date(as_of))
    later = datetime.combine(due_on, as_of.astimezone(timezone.utc).timetz())
    today = aged_tickets(incidents, WorkCalendar(holidays, as_of), cfg)
    ages_later = WorkCalendar(holidays, later).with_ages(today.drop("comment_age").withColumnRenamed("state_age", "age_today"), {"state_age": "state_since"})
    rule_today = F.coalesce(_rule_on(rules, "age_today"), F.lit(False))
    rule_later = F.coalesce(_rule_on(rules, "state_age"), F.lit(False))
    return ages_later.where(rule_later & ~rule_today).select(
        "incident_id", "ticket_number", F.lit(due_on).alias("due_on")
    )


def _rule_on(rules: SelectionRules, age_col: str):
    return (
        F.col("priority").isin(list(rules.low_priorities))
        & (F.col("state_internal") == F.lit(rules.await_state))
        & (F.col(age_col) > F.lit(rules.unconfirmed_days))
    )


def second_pass(spark: SparkSession, p: TriagePass, root: str) -> TriagePass:
    """Store ``p``, then build the same pass over its own results: the next snapshot as tickets and
    the calls it booked added to the call list."""
    write_pass(spark, p, root)
    next_incidents = stored_table(spark, root, p.run_id, "incidents_next")
    booked = stored_table(spark, root, p.run_id, "new_calls")
    calls = p.inputs.phone_calls.unionByName(new_calls_as_phone_calls(booked, p.as_of))
    inputs = p.inputs.with_(incidents=next_incidents, phone_calls=calls)
    return TriagePass(inputs, p.cfg, p.as_of, p.run_id + "-second")
