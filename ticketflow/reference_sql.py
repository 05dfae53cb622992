"""Reference SQL for DuckDB: set-based statements of what several jobs return.

Each statement runs over views named after the input tables (session time zone UTC) and is kept
in a ``.sql`` file beside the module of the job it describes; ``{name}`` placeholders splice in
another statement as a subquery. Tests compare the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

_FILES = {
    "triage_actions": "plans/triage_actions.sql",
    "triage_stream": "streaming/triage_stream.sql",
    "working_day_age": "functions/working_day_age.sql",
    "selection_candidates": "operators/selection_candidates.sql",
    "next_incident_snapshot": "plans/next_incident_snapshot.sql",
    "snapshot_changes": "operators/snapshot_changes.sql",
}


def sql_text(relative: str) -> str:
    """A statement with its ``{name}`` parts filled in, recursively."""
    text = (_HERE / relative).read_text()
    for name, path in _FILES.items():
        marker = "{" + name + "}"
        if marker in text:
            text = text.replace(marker, sql_text(path))
    return text


REFERENCE_SQL = {
    "triage_pass": sql_text("plans/triage_actions.sql"),
    "route_candidates": sql_text("operators/route_candidates.sql"),
    "eligible_candidates": sql_text("operators/eligible_candidates.sql"),
    "pass_action_counts": sql_text("plans/pass_action_counts.sql"),
    "actions_by_priority": sql_text("plans/actions_by_priority.sql"),
    "candidate_skip_reasons": sql_text("plans/candidate_skip_reasons.sql"),
    "blocked_call_requests": sql_text("plans/blocked_call_requests.sql"),
    "warning_stamps": sql_text("plans/warning_stamps.sql"),
    "activate": sql_text("plans/activate.sql"),
    "soft_close": sql_text("plans/soft_close.sql"),
    "pass_note_log": sql_text("plans/pass_note_log.sql"),
    "dedupe_action_log": sql_text("operators/ledger_dedupe.sql"),
    "daily_action_trend": sql_text("operators/ledger_daily_action_trend.sql"),
    "late_ledger_rows": sql_text("operators/ledger_late_rows.sql"),
    "warning_history": sql_text("operators/ledger_warning_history.sql"),
    "repeat_warnings": sql_text("operators/ledger_repeat_warnings.sql"),
    "close_after_warning": sql_text("operators/ledger_close_after_warning.sql"),
    "run_summary": sql_text("operators/ledger_run_summary.sql"),
    "duplicate_candidates": sql_text("operators/candidates_duplicates.sql"),
    "late_candidate_rows": sql_text("operators/candidates_late_rows.sql"),
    "top_listed_tickets": sql_text("operators/candidates_top_listed.sql"),
    "candidate_quality_report": sql_text("operators/candidates_quality.sql"),
    "contactless_active_tickets": sql_text("operators/tickets_contactless.sql"),
    "calls_on_inactive_tickets": sql_text("operators/tickets_calls_on_inactive.sql"),
    "multiple_open_calls": sql_text("operators/tickets_multiple_open_calls.sql"),
    "duplicate_ticket_numbers": sql_text("operators/tickets_duplicate_numbers.sql"),
    "stale_warning_stamps": sql_text("operators/tickets_stale_warning_stamps.sql"),
    "working_day_age": sql_text("functions/working_day_age.sql"),
    "select_candidates": sql_text("operators/selection_candidates.sql"),
    "next_incident_snapshot": sql_text("plans/next_incident_snapshot.sql"),
    "incident_action_timeline": sql_text("operators/ledger_timeline.sql"),
    "reconcile_pass_with_ledger": sql_text("plans/reconcile_pass_with_ledger.sql"),
    "resume_pass_from_ledger": sql_text("plans/resume_pass_from_ledger.sql"),
    "emails_per_contact": sql_text("plans/emails_per_contact.sql"),
    "sampled_pass_audit": sql_text("operators/sampled_pass_audit.sql"),
    "select_and_triage": sql_text("plans/select_and_triage.sql"),
    "incremental_triage": sql_text("plans/triage_actions.sql"),
    "merge_actions_into_ledger": sql_text("operators/ledger_merge.sql"),
    "snapshot_changes": sql_text("operators/snapshot_changes.sql"),
    "load_candidates": sql_text("sources/load_candidates.sql"),
    "load_or_empty": sql_text("sources/load_candidates.sql"),
    "triage_pass_restart": sql_text("plans/triage_actions.sql"),
    "action_log_stream_counts": sql_text("operators/ledger_stream_counts.sql"),
    "upsert_incident_store": sql_text("plans/upsert_incident_store.sql"),
    "write_pass_outputs": sql_text("plans/write_pass_outputs.sql"),
    "triage_stream": sql_text("streaming/triage_stream.sql"),
    "second_pass": sql_text("plans/second_pass.sql"),
    "upcoming_soft_closes": sql_text("operators/upcoming_soft_closes.sql"),
    "select_client_process": sql_text("operators/select_client_process.sql"),
    "select_stale_comments": sql_text("operators/select_stale_comments.sql"),
    "load_and_triage": sql_text("plans/triage_actions.sql"),
    "open_calls_to_cancel_after_pass": sql_text("plans/open_calls_to_cancel_after_pass.sql"),
    "restore_warning_stamps": sql_text("operators/tickets_warning_stamps_to_restore.sql"),
    "ticket_state_history": sql_text("operators/ledger_ticket_state_history.sql"),
    "reopened_after_auto_close": sql_text("operators/ledger_reopened_after_auto_close.sql"),
    "selection_limit_curve": sql_text("operators/selection_limit_curve.sql"),
    "call_workload_per_agent": sql_text("operators/tickets_call_workload.sql"),
    "soft_closes_without_warning": sql_text("plans/soft_closes_without_warning.sql"),
    "guarded_pass": sql_text("plans/guarded_pass.sql"),
    "stream_vs_batch_differences": sql_text("streaming/stream_vs_batch_differences.sql"),
}

# Statements whose results hold structs or lists of structs; compared in the tests.
STRUCT_REFERENCE_SQL = {
    "create_calls": sql_text("plans/create_calls.sql"),
    "auto_close": sql_text("plans/auto_close.sql"),
    "warning_emails": sql_text("plans/warning_emails.sql"),
    "warning_notes": sql_text("plans/warning_notes.sql"),
}
