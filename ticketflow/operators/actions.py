"""Output records of a pass, as projections of the per-ticket decisions and the acted rows.

``decisions`` has one row per ticket named by the list (see ``tickets``); ``acted_rows``
has one row per phase 2-4 candidate row of an open ticket, with the ticket's contact fields.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.config import ACTIONS, TriageConfig
from ticketflow.functions.ids import uuid_from_text
from ticketflow.functions.texts import (
    call_title,
    effective_contact,
    entity_ref,
    party_list,
    support_tag,
    tags,
)
from ticketflow.operators.lookups import SupportUser
from ticketflow.operators.skew import join_split_hot
from ticketflow.schemas import REF_LIST

NO_SUPPORT_USER = "a closing warning is due but support_user has no row"


@dataclass(frozen=True)
class PassContext:
    cfg: TriageConfig
    as_of: datetime
    run_id: str
    support: SupportUser | None
    functional_id: Column
    subject_id: Column
    template_id: Column

    @property
    def full(self) -> str:
        return (self.support.full_name or "") if self.support else ""

    @property
    def nick(self) -> str:
        return (self.support.nick_name or "") if self.support else ""


def closures(decisions: DataFrame, ctx: PassContext) -> DataFrame:
    """Phase 1: one closure per closed ticket, caused by its first closing row."""
    cfg = ctx.cfg
    comment = cfg.close_comment
    return decisions.where(F.col("closed")).select(
        F.col("close_seq").alias("seq"),
        "incident_id",
        F.lit(comment).alias("comment"),
        tags("WEB", cfg.service_tag, "AutoClose", support_tag(ctx.nick)).alias("note_subject"),
        F.lit(f"*WEB* {comment}").alias("note_text"),
        F.lit(cfg.close_reason).alias("reason"),
        entity_ref(cfg.close_functional[0], ctx.functional_id).alias("functional"),
        entity_ref(cfg.close_subject[0], ctx.subject_id).alias("subject"),
        F.lit(cfg.close_resolution_subject).alias("resolution_subject"),
        F.lit(cfg.close_status).alias("status"),
        F.lit(cfg.closed_state).alias("state_internal"),
        F.lit(cfg.close_problem_side).alias("problem_side"),
    )


def soft_closes(acted_rows: DataFrame, ctx: PassContext) -> DataFrame:
    """Phase 2: a comment and note with internal state Closed, per row."""
    cfg = ctx.cfg
    comment = cfg.soft_close_comment
    return acted_rows.where(F.col("phase") == 2).select(
        "seq",
        "incident_id",
        F.lit(2).alias("phase"),
        F.lit(comment).alias("comment"),
        tags("WEB", cfg.service_tag, ctx.full, support_tag(ctx.nick)).alias("note_subject"),
        F.lit(f"*WEB* {comment}{cfg.soft_close_note_suffix}").alias("note_text"),
        F.lit(cfg.closed_state).alias("state_internal"),
    )


def activations(acted_rows: DataFrame, ctx: PassContext) -> DataFrame:
    """Phase 4: a comment and note with internal state Awaiting, per row; the subject names the label."""
    cfg = ctx.cfg
    return acted_rows.where(F.col("phase") == 4).select(
        "seq",
        "incident_id",
        F.lit(4).alias("phase"),
        F.lit(cfg.activate_comment).alias("comment"),
        tags("service", cfg.service_tag, F.col("selection_type"), ctx.full, support_tag(ctx.nick)).alias(
            "note_subject"
        ),
        F.lit(cfg.activate_comment).alias("note_text"),
        F.lit(cfg.awaiting_state).alias("state_internal"),
    )


def comments(acted_rows: DataFrame, ctx: PassContext) -> DataFrame:
    """Soft closes and activations together, as the comment service receives them."""
    return soft_closes(acted_rows, ctx).unionByName(activations(acted_rows, ctx))


def _from_party(ctx: PassContext) -> Column:
    if ctx.support is None:
        return F.raise_error(F.lit(NO_SUPPORT_USER)).cast(REF_LIST)
    return party_list(entity_ref("user", F.lit(ctx.support.user_id)))


def warning_rows(acted_rows: DataFrame) -> DataFrame:
    return acted_rows.where(F.col("phase") == 3)


def warning_emails(acted_rows: DataFrame, ctx: PassContext) -> DataFrame:
    """Phase 3: closing-warning email from the support account to the ticket's contact."""
    contact = effective_contact(F.col("responsible_contact_id"), F.col("primary_contact_id"))
    return warning_rows(acted_rows).select(
        "seq",
        "incident_id",
        entity_ref("incident", F.col("incident_id")).alias("regarding"),
        ctx.template_id.alias("template_id"),
        _from_party(ctx).alias("from_party"),
        party_list(entity_ref("contact", contact)).alias("to_party"),
    )


def warning_notes(acted_rows: DataFrame, ctx: PassContext) -> DataFrame:
    """Phase 3: the audit note of each warning email."""
    cfg = ctx.cfg
    return warning_rows(acted_rows).select(
        "seq",
        "incident_id",
        F.lit(3).alias("phase"),
        entity_ref("incident", F.col("incident_id")).alias("regarding"),
        tags("WEB", cfg.service_tag, "WarningLetter", ctx.full, support_tag(ctx.nick)).alias("note_subject"),
        F.lit(cfg.warning_note).alias("note_text"),
    )


def warning_stamps(acted_rows: DataFrame, ctx: PassContext) -> DataFrame:
    """Phase 3: the warning time of each warned ticket, overwritten whatever it was."""
    return warning_rows(acted_rows).select("seq", "incident_id", F.lit(ctx.as_of).alias("warned_at"))


def call_id(run_id: str, incident_id: Column) -> Column:
    """Id of the call a run books for a ticket: stable across retries of the same run."""
    return uuid_from_text(F.concat(F.lit(run_id + ":"), incident_id))


def call_decisions(decisions: DataFrame) -> DataFrame:
    """Open tickets whose first flagged activation asks for a call and that have no call yet."""
    return decisions.where(F.col("call_request").isNotNull() & F.col("call_allowed"))


def new_calls(decisions: DataFrame, ctx: PassContext) -> DataFrame:
    """Phase 5: one new phone call per ticket."""
    cfg = ctx.cfg
    contact = effective_contact(F.col("responsible_contact_id"), F.col("primary_contact_id"))
    return call_decisions(decisions).select(
        F.col("call_request.seq").alias("seq"),
        "incident_id",
        call_id(ctx.run_id, F.col("incident_id")).alias("phone_call_id"),
        entity_ref("incident", F.col("incident_id")).alias("incident"),
        call_title(cfg.call_title_prefix, F.col("ticket_number")).alias("title"),
        F.lit(cfg.call_comment).alias("comment"),
        entity_ref("contact", contact).alias("contact"),
    )


def blocked_call_requests(decisions: DataFrame, acted_rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Flagged activation rows not booked because the ticket already has a call.

    ``hot`` is the bounded set of hot tickets; their rows meet the ticket table by broadcast.
    """
    blocked = decisions.where(F.col("active") & ~F.col("closed") & (F.col("existing_calls") > 0)).select(
        "incident_id", "existing_calls"
    )
    flagged = acted_rows.where((F.col("phase") == 4) & F.col("wants_call")).select("seq", "incident_id")
    return join_split_hot(flagged, blocked, "incident_id", hot).select(
        "seq", "incident_id", F.col("existing_calls").cast("long")
    )


def action_ledger(decisions: DataFrame, acted_rows: DataFrame, cfg: TriageConfig) -> DataFrame:
    """One row per action the pass takes: seq, incident_id, phase, action, selection_type."""
    name = F.element_at(F.create_map(*[F.lit(x) for kv in ACTIONS.items() for x in kv]), F.col("phase"))
    closed = decisions.where(F.col("closed")).select(
        F.col("close_seq").alias("seq"), "incident_id", F.lit(1).alias("phase"),
        F.lit(cfg.close_label).alias("selection_type"),
    )
    rows = acted_rows.select("seq", "incident_id", "phase", "selection_type")
    calls = call_decisions(decisions).select(
        F.col("call_request.seq").alias("seq"), "incident_id", F.lit(5).alias("phase"),
        F.col("call_request.selection_type").alias("selection_type"),
    )
    return closed.unionByName(rows).unionByName(calls).select(
        "seq", "incident_id", F.col("phase").cast("int"), name.alias("action"), "selection_type"
    )


def note_log(closure_df: DataFrame, comment_df: DataFrame, warning_note_df: DataFrame) -> DataFrame:
    """All notes of the pass in one table, repeats kept."""
    cols = ["seq", "incident_id", "phase", "note_subject", "note_text"]
    return (
        closure_df.select("seq", "incident_id", F.lit(1).alias("phase"), "note_subject", "note_text")
        .unionByName(comment_df.select(*cols))
        .unionByName(warning_note_df.select(*cols))
    )
