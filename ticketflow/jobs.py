"""Ready-to-run jobs: each takes a Spark session and a folder of input tables.

Every job reads the parquet tables it needs from ``folder`` with their declared schemas, runs one
operator or plan over the whole tables and returns a DataFrame. Jobs that store results keep them
under the shared folder named by ``spark.checkpoint.dir`` (see ``workspace``). Times are UTC;
the reference time and run id default to those of the daily pass of 2024-02-29. Jobs that build on
what they did before take ``root``, the folder that keeps their state from call to call; without it
they start afresh.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.config import DEFAULT_AS_OF, DEFAULT_RUN_ID, TriageConfig
from ticketflow.functions.workdays import WorkCalendar
from ticketflow.operators import candidate_reports as CR
from ticketflow.operators import ledger as L
from ticketflow.operators import sketches as SK
from ticketflow.operators import ticket_reports as TR
from ticketflow.operators import rule_fit, timeline
from ticketflow.operators.audit import sample_actions
from ticketflow.operators.routing import eligible_candidates as eligible_rows
from ticketflow.operators.routing import route_candidates as routed
from ticketflow.operators.selection import (
    SelectionRules,
    aged_tickets,
    client_process_rule,
    select_by,
    select_candidates as select_all,
    selection_limit_curve as limit_curve,
    stale_comment_rule,
    tickets_out_of_reach,
    call_wish,
    unconfirmed_rule,
    warning_due_rule,
)
from ticketflow.operators.snapshot import field_changes
from ticketflow.plans import daily, incident_store, ledger_store, recovery, service, store
from ticketflow.plans.triage import TriagePass
from ticketflow.sources.candidates import bind_candidates, empty_candidates, load_candidates as load_bound, load_or_empty as load_lenient
from ticketflow.sources.tables import TriageInputs, read_inputs, read_table
from ticketflow.workspace import exists, job_folder

CFG = TriageConfig()
RULES = SelectionRules()


def utc_session(spark: SparkSession) -> SparkSession:
    """All times of the job are UTC; render and truncate them that way."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _pass(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID) -> TriagePass:
    utc_session(spark)
    return TriagePass(read_inputs(spark, folder), CFG, as_of, run_id)


def _stored_pass(spark: SparkSession, folder: str, job: str, as_of: datetime = DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID) -> TriagePass:
    """A pass whose per-ticket decisions and acted rows are written once to the shared folder, for
    jobs that read several of its outputs: each output then projects stored tables instead of
    recomputing the list aggregation."""
    p = _pass(spark, folder, as_of, run_id)
    return store.stored_pass(spark, p, store.run_folder(job_folder(spark, job), run_id))


def _calendar(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> WorkCalendar:
    return WorkCalendar(read_table(spark, folder, "holidays"), as_of)


def _aged(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    utc_session(spark)
    return aged_tickets(read_table(spark, folder, "incidents"), _calendar(spark, folder, as_of), CFG)


# -- routing and the actions of one pass ------------------------------------------------------

def route_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Phase and call wish of every candidate row, before any guard."""
    return routed(read_table(spark, folder, "candidates"), CFG)


def eligible_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows passing the label, id and active-ticket guards, with their phase."""
    cands = bind_candidates(read_table(spark, folder, "candidates"))
    return eligible_rows(cands, read_table(spark, folder, "incidents"), CFG)


def auto_close(spark: SparkSession, folder: str) -> DataFrame:
    """Closures: one per ticket whose client business process stalled."""
    return _pass(spark, folder).closures


def soft_close(spark: SparkSession, folder: str) -> DataFrame:
    """Comments marking tickets closed internally, one per row."""
    return _pass(spark, folder).soft_closes


def warning_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Closing-warning email requests; fails at once when one is due and no support account exists."""
    p = _pass(spark, folder)
    p.check_before_write()
    return p.emails


def warning_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The audit note of each closing-warning email."""
    return _pass(spark, folder).warning_notes


def warning_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Warning-time updates of warned tickets."""
    return _pass(spark, folder).warning_stamps


def activate(spark: SparkSession, folder: str) -> DataFrame:
    """Reactivation comments for tickets with any non-reserved label."""
    return _pass(spark, folder).activations


def create_calls(spark: SparkSession, folder: str) -> DataFrame:
    """New follow-up phone calls."""
    return _pass(spark, folder).new_calls


def pass_note_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every note a pass attaches to tickets."""
    return _stored_pass(spark, folder, "pass_note_log").notes


def pass_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and tickets per phase, action and label."""
    return TR.pass_action_counts(_stored_pass(spark, folder, "pass_action_counts").actions)


def blocked_call_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Call requests not booked because the ticket already has a call."""
    return _stored_pass(spark, folder, "blocked_call_requests").blocked_calls


def actions_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and tickets per action and ticket priority."""
    p = _stored_pass(spark, folder, "actions_by_priority")
    return TR.actions_by_priority(p.actions, p.inputs.incidents)


def emails_per_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Warning emails and tickets per recipient contact."""
    return TR.emails_per_contact(warning_emails(spark, folder))


def sampled_pass_audit(spark: SparkSession, folder: str, n: int = 50, salt: str = "audit") -> DataFrame:
    """A reproducible sample of each action kind for manual review."""
    return sample_actions(_stored_pass(spark, folder, "sampled_pass_audit").actions, n, salt)


def candidate_skip_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The first failed guard of every candidate row that produced no action."""
    p = _stored_pass(spark, folder, "candidate_skip_reasons")
    return CR.skip_reasons(p.inputs.candidates, p.inputs.incidents, p.decisions, CFG)


# -- stored passes ------------------------------------------------------------------------------

def triage_pass(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID, root: str | None = None) -> DataFrame:
    """The whole pass, every output stored under the run; returns the stored action ledger."""
    p = _pass(spark, folder, run_id=run_id)
    root = root or job_folder(spark, "triage_pass")
    store.write_pass(spark, p, root, count=False)
    return store.stored_table(spark, root, run_id, "actions")


def write_pass_outputs(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID, root: str | None = None) -> DataFrame:
    """Store all eight output tables of a pass; rows read back per table."""
    p = _pass(spark, folder, run_id=run_id)
    return store.counts_frame(spark, store.write_pass(spark, p, root or job_folder(spark, "write_pass_outputs")))


def next_incident_snapshot(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID, root: str | None = None) -> DataFrame:
    """The ticket table after the pass, stored under the run."""
    p = _pass(spark, folder, run_id=run_id)
    root = root or job_folder(spark, "next_incident_snapshot")
    store.write_pass(spark, p, root, count=False)
    return store.stored_table(spark, root, run_id, "incidents_next")


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ticket and field the pass changes."""
    p = _stored_pass(spark, folder, "snapshot_changes")
    return field_changes(p.inputs.incidents, p.incidents_next)


def incremental_triage(spark: SparkSession, folder: str, after_seq: int | None = None, root: str | None = None) -> DataFrame:
    """Triage only candidates after the last processed position (all rows on a first run)."""
    p = _pass(spark, folder)
    actions, _ = store.incremental_pass(spark, p, root or job_folder(spark, "incremental_triage"), after_seq)
    return actions


def _service(spark: SparkSession, folder: str, root: str) -> service.TriageService:
    utc_session(spark)
    tables = {name: read_table(spark, folder, name) for name in ("incidents", "phone_calls", "support_user", "codes")}
    return service.TriageService(spark, root, TriageInputs(candidates=empty_candidates(spark), **tables), CFG)


def load_and_triage(spark: SparkSession, folder: str, source: str | None = None, run_id: str = DEFAULT_RUN_ID,
                    as_of: datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The whole start: load the list (``source``, by default the folder's candidates), triage it and keep tickets and
    calls under ``root`` for the next start. A list that can't be read gives an empty pass."""
    kept = _service(spark, folder, root or job_folder(spark, "load_and_triage"))
    return kept.start(load_lenient(spark, source or f"{folder.rstrip('/')}/candidates.parquet"), run_id, as_of)


def catch_up_missed_days(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Work off the lists of several missed days in order, each from the tickets and calls that the day before left."""
    kept = _service(spark, folder, root or job_folder(spark, "catch_up_missed_days"))
    return service.catch_up(kept, read_table(spark, folder, "candidates"))


def open_calls_to_cancel_after_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Open phone calls that the pass makes pointless by closing their ticket."""
    p = _pass(spark, folder)
    return TR.open_calls_of_closed(p.inputs.phone_calls, p.decisions)


def upsert_incident_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the pass's ticket changes into a stored ticket table; changed tickets and column counts."""
    work = job_folder(spark, "upsert_incident_store")
    p = store.stored_decisions(spark, _pass(spark, folder), work)
    path = (root or work) + "/incidents"
    if not exists(spark, path):
        incident_store.create_store(spark, p.inputs.incidents, path)
    return incident_store.upsert(spark, path, p.incidents_next)


def restore_warning_stamps(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Warning times that the stored ticket table lost, restored from the ledger."""
    path = (root or job_folder(spark, "restore_warning_stamps")) + "/incidents"
    if not exists(spark, path):
        incident_store.create_store(spark, read_table(spark, folder, "incidents"), path)
    return incident_store.restore_warning_stamps(spark, path, _log(spark, folder))


def guarded_pass(spark: SparkSession, folder: str, factor: float = 2, root: str | None = None) -> DataFrame:
    """A pass's actions by kind beside those of earlier passes. Its outputs are stored only if none is far more frequent than ever."""
    return recovery.guarded_pass(spark, _pass(spark, folder), _log(spark, folder), root or job_folder(spark, "guarded_pass"), factor)


def undo_pass(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, next_as_of: datetime = DEFAULT_AS_OF + timedelta(days=1),
              root: str | None = None) -> DataFrame:
    """The tickets without the pass of ``as_of``, which ran on a wrong list, but with all that the next day's pass did since."""
    return recovery.undo_pass(spark, _pass(spark, folder, as_of), read_table(spark, folder, "holidays"), next_as_of, root or job_folder(spark, "undo_pass"))


def restore_tickets_from_backup(spark: SparkSession, folder: str, backup_at: datetime = datetime(2024, 2, 15, tzinfo=timezone.utc),
                                root: str | None = None) -> DataFrame:
    """A backup of the ticket table brought up to date from the ledger, stored as a table of its own."""
    restored = recovery.replayed_tickets(read_table(spark, folder, "incidents"), _log(spark, folder), read_table(spark, folder, "codes"), backup_at, CFG)
    path = (root or job_folder(spark, "restore_tickets_from_backup")) + "/restored_incidents"
    restored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def second_pass(spark: SparkSession, folder: str) -> DataFrame:
    """The pass run again on its own results: no close or call may repeat."""
    p = _pass(spark, folder)
    return daily.second_pass(spark, p, job_folder(spark, "second_pass")).actions


# -- loading ------------------------------------------------------------------------------------

def load_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate list, typed and normalized; a malformed id fails the load."""
    return load_bound(spark, f"{folder.rstrip('/')}/candidates.parquet")


def load_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate list, or no rows at all if it cannot be read or bound."""
    return load_lenient(spark, f"{folder.rstrip('/')}/candidates.parquet")


# -- the ledger ---------------------------------------------------------------------------------

def _log(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, folder, "action_log")


def dedupe_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with redelivered copies collapsed, stored as a table."""
    path = job_folder(spark, "dedupe_action_log") + "/ledger"
    return ledger_store.write_clean_ledger(spark, _log(spark, folder), path)


def merge_actions_into_ledger(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF,
                              root: str | None = None) -> DataFrame:
    """The ledger after upserting one pass's actions as run ``run_id``."""
    p = _stored_pass(spark, folder, "merge_actions_into_ledger", as_of, run_id)
    path = (root or job_folder(spark, "merge_actions_into_ledger")) + "/ledger"
    return ledger_store.merge_actions(spark, path, p.actions, run_id, as_of, _log(spark, folder))


def _resumed(spark: SparkSession, folder: str, run_id: str | None, root: str) -> tuple[DataFrame, str | None]:
    """The owed actions of a run, and the part of the output tables under ``root`` that holds their records."""
    log = _log(spark, folder)
    run_id = run_id or L.latest_run_id(log)
    p = _stored_pass(spark, folder, "resume_pass_from_ledger", run_id=run_id)
    parts = []

    def perform(missing: DataFrame, recorded: int) -> None:
        parts.append(f"run_id={run_id}/after={recorded}")
        store.write_outputs_of(p, missing, root, parts[0])

    missing = ledger_store.append_missing(spark, f"{root}/ledger", p.actions, run_id, DEFAULT_AS_OF, log, perform)
    return missing, parts[0] if parts else None


def resume_pass_from_ledger(spark: SparkSession, folder: str, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """The actions of run ``run_id`` the ledger does not record yet. Their closures, comments, emails, notes,
    stamps and calls are stored first, then the ledger records them."""
    return _resumed(spark, folder, run_id, root or job_folder(spark, "resume_pass_from_ledger"))[0]


def resumed_pass_records(spark: SparkSession, folder: str, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """Like ``resume_pass_from_ledger``, but returns the records that were stored: one row per closure, comment, email,
    note, stamp and call that the run still owed."""
    root = root or job_folder(spark, "resumed_pass_records")
    missing, part = _resumed(spark, folder, run_id, root)
    if part is None:
        return spark.createDataFrame([], "table_name string, seq bigint, phase int, incident_id string, text string")
    return store.stored_records(spark, root, part)


def reconcile_pass_with_ledger(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Actions missing from the ledger, or recorded but not expected, for one run."""
    log = _log(spark, folder)
    run_id = run_id or L.latest_run_id(log)
    return L.reconcile(_stored_pass(spark, folder, "reconcile_pass_with_ledger", run_id=run_id).actions, log, run_id)


def daily_action_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Actions, tickets and share per day and action kind."""
    return L.daily_action_trend(_log(spark, folder))


def late_ledger_rows(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    """Ledger rows received more than the threshold after they were logged."""
    return L.late_rows(_log(spark, folder), threshold_seconds)


def warning_history(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings per ticket across passes."""
    return L.warning_history(_log(spark, folder))


def repeat_warnings(spark: SparkSession, folder: str, min_warnings: int = 3) -> DataFrame:
    """Tickets warned again and again but never closed."""
    return L.repeat_warnings(_log(spark, folder), read_table(spark, folder, "incidents"), min_warnings)


def incident_action_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket's actions across passes, in order."""
    return L.incident_action_timeline(_log(spark, folder))


def ticket_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of each ticket's internal state as earlier passes set it."""
    return timeline.ticket_state_history(_log(spark, folder), job_folder(spark, "ticket_state_history"))


def reopened_after_auto_close(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the tickets each pass closed came back, and how soon."""
    return timeline.reopened_after_auto_close(_log(spark, folder), job_folder(spark, "reopened_after_auto_close"))


def close_after_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from a ticket's first warning to its close."""
    return L.close_after_warning(_log(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per earlier pass."""
    return L.run_summary(_log(spark, folder))


def approx_daily_tickets_acted(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tickets acted on per day."""
    return L.approx_daily_tickets(_log(spark, folder))


# -- the candidate list -------------------------------------------------------------------------

def candidate_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with each of ten data problems in the candidate list."""
    return CR.quality_report(read_table(spark, folder, "candidates"), read_table(spark, folder, "incidents"), CFG)


def late_candidate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows selected more than an hour before a row listed earlier."""
    utc_session(spark)
    return CR.late_candidate_rows(read_table(spark, folder, "candidates"))


def duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets listed more than once."""
    return CR.duplicate_candidates(read_table(spark, folder, "candidates"))


def top_listed_tickets(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The tickets filling most rows of the list."""
    return CR.top_listed(read_table(spark, folder, "candidates"), read_table(spark, folder, "incidents"), n)


def approx_distinct_tickets_per_label(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tickets per label."""
    return SK.approx_distinct_per_label(read_table(spark, folder, "candidates"))


def approx_frequent_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets holding an outsized share of the list, from one pass with a frequency summary."""
    return SK.frequent_tickets(read_table(spark, folder, "candidates"))


# -- tickets and calls --------------------------------------------------------------------------

def contactless_active_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Active tickets with no usable client contact."""
    return TR.contactless_active(read_table(spark, folder, "incidents"), CFG)


def calls_on_inactive_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Open calls on tickets that are unknown or no longer active."""
    return TR.calls_on_inactive(read_table(spark, folder, "phone_calls"), read_table(spark, folder, "incidents"), CFG)


def multiple_open_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with more than one open call."""
    return TR.multiple_open_calls(read_table(spark, folder, "phone_calls"))


def duplicate_ticket_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket numbers held by several tickets."""
    return TR.duplicate_ticket_numbers(read_table(spark, folder, "incidents"))


def stale_warning_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Active tickets warned before their current state began."""
    return TR.stale_warning_stamps(read_table(spark, folder, "incidents"), CFG)


def call_workload_per_agent(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open and overdue phone calls of each agent, and those that nobody has."""
    utc_session(spark)
    return TR.call_workload(read_table(spark, folder, "phone_calls"), read_table(spark, folder, "call_assignments"), as_of)


def soft_closes_without_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that the pass soft-closes though their client was never warned in their present state."""
    p = _pass(spark, folder)
    return TR.soft_closes_without_warning(p.rows, p.decisions, p.inputs.incidents, _log(spark, folder))


# -- selection ----------------------------------------------------------------------------------

def working_day_age(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Working days each ticket spent in its state and since its last comment."""
    utc_session(spark)
    incidents = read_table(spark, folder, "incidents")
    return _calendar(spark, folder, as_of).with_ages(
        incidents.select("incident_id", "state_since", "last_comment_at"),
        {"state_age": "state_since", "comment_age": "last_comment_at"},
    ).select("incident_id", "state_age", "comment_age")


def approx_working_age_quantiles(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of state age per internal state, active tickets."""
    aged = _aged(spark, folder, as_of).where(F.col("state_since").isNotNull())
    return SK.approx_quantiles(aged, "state_internal", "state_age", [0.5, 0.9], ["p50", "p90"])


def select_unconfirmed(spark: SparkSession, folder: str, days: int = 5) -> DataFrame:
    """Low-priority tickets unconfirmed for more than ``days`` working days."""
    return select_by(_aged(spark, folder), unconfirmed_rule(RULES, days), CFG.soft_close_label)


def select_warning_due(spark: SparkSession, folder: str, days: int = 4, close_days: int = 5) -> DataFrame:
    """Low-priority tickets due a closing warning, not yet warned in their state."""
    return select_by(_aged(spark, folder), warning_due_rule(RULES, days, close_days), CFG.warn_label)


def select_client_process(spark: SparkSession, folder: str, days: int = 10) -> DataFrame:
    """Tickets stuck on the client's business process."""
    return select_by(_aged(spark, folder), client_process_rule(RULES, days), CFG.close_label)


def select_stale_comments(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """In-progress tickets with a stale last comment; urgent ones ask for a call."""
    return select_by(_aged(spark, folder), stale_comment_rule(RULES, days), RULES.stale_comment_label, call_wish(RULES))


def select_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The whole labelled candidate list from all four rules, in one scan."""
    return select_all(_aged(spark, folder), CFG, RULES)


def selection_limit_curve(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tickets and calls that each selection rule would yield at every day limit."""
    return limit_curve(_aged(spark, folder, as_of), CFG, RULES)


def tickets_no_rule_reaches(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active tickets that no selection rule will ever pick, however long they wait."""
    return tickets_out_of_reach(_aged(spark, folder, as_of), RULES)


def fit_selection_rules(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The day limits with which each rule comes closest to the delivered list. The tickets on which they differ are stored
    in ``{root}/differences``."""
    root = root or job_folder(spark, "fit_selection_rules")
    entries = rule_fit.rule_entries(_aged(spark, folder, as_of), read_table(spark, folder, "candidates"), CFG, RULES)
    entries.write.mode("overwrite").parquet(f"{root}/entries")
    entries = spark.read.parquet(f"{root}/entries")
    rule_fit.fitted_limits(entries, CFG, RULES).write.mode("overwrite").parquet(f"{root}/limits")
    limits = spark.read.parquet(f"{root}/limits")
    rule_fit.differing_tickets(entries, limits).write.mode("overwrite").parquet(f"{root}/differences")
    return limits


def select_and_triage(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Select candidates from the snapshot, store the list, triage it; the pass's actions."""
    utc_session(spark)
    root = root or job_folder(spark, "select_and_triage")
    p = daily.select_and_triage(
        spark,
        read_table(spark, folder, "incidents"), read_table(spark, folder, "holidays"),
        read_table(spark, folder, "phone_calls"), read_table(spark, folder, "support_user"),
        read_table(spark, folder, "codes"), as_of, root, CFG, RULES,
    )
    return store.stored_table(spark, root, p.run_id, "actions")


def backfill_daily_passes(spark: SparkSession, folder: str, start: date = date(2024, 2, 29), end: date = date(2024, 3, 13),
                          root: str | None = None) -> DataFrame:
    """Replay the daily job over a range of working days, each from the previous day's snapshot."""
    utc_session(spark)
    return daily.backfill(
        spark,
        read_table(spark, folder, "incidents"), read_table(spark, folder, "holidays"),
        read_table(spark, folder, "phone_calls"), read_table(spark, folder, "support_user"),
        read_table(spark, folder, "codes"), start, end, root or job_folder(spark, "backfill_daily_passes"), 6, CFG, RULES,
    )


def upcoming_soft_closes(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tickets due for soft closing on the next working day but not today."""
    utc_session(spark)
    return daily.upcoming_soft_closes(
        read_table(spark, folder, "incidents"), read_table(spark, folder, "holidays"), as_of, CFG, RULES
    )


# -- streams ------------------------------------------------------------------------------------

def triage_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Triage the candidate table read as a stream; all actions stored once processing caught up."""
    from ticketflow.streaming.triage_stream import TriageStream

    utc_session(spark)
    inputs = read_inputs(spark, folder)
    stream = TriageStream(spark, inputs, root or job_folder(spark, "triage_stream"), CFG)
    stream.run(f"{folder.rstrip('/')}/candidates.parquet*", max_files_per_trigger).awaitTermination()
    return stream.table("actions")


def action_log_stream_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Actions and tickets per run and kind, from the ledger read as a stream."""
    from ticketflow.streaming.ledger_counts import LedgerCounts

    utc_session(spark)
    counts = LedgerCounts(spark, root or job_folder(spark, "action_log_stream_counts"))
    counts.run(f"{folder.rstrip('/')}/action_log.parquet*", max_files_per_trigger).awaitTermination()
    return counts.counts()


def stream_vs_batch_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that the stream treats differently from the batch pass, and by which actions."""
    return TR.stream_differences(_stored_pass(spark, folder, "stream_vs_batch_differences").actions, triage_stream(spark, folder))
