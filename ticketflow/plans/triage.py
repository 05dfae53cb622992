"""The triage pass as one lazy plan over its input DataFrames.

``TriagePass`` exposes every output of a pass as a DataFrame. Nothing runs until an output is
evaluated; two small lookups (support account, code ids) are fetched when the pass is built.
The two intermediate tables, ``decisions`` (one row per ticket) and ``acted_rows`` (one row per
phase 2-4 action), are what every output projects from; ``store.write_pass`` writes them first so
that the outputs are computed from stored data rather than from a long lineage.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.config import DEFAULT_AS_OF, DEFAULT_RUN_ID, TriageConfig
from ticketflow.operators import actions as A
from ticketflow.operators.lookups import code_column, support_user_of
from ticketflow.operators.membership import split_by_keys
from ticketflow.operators.routing import routed_rows
from ticketflow.operators.skew import hot_keys_from_counts, join_split_hot
from ticketflow.operators.snapshot import apply_decisions
from ticketflow.operators.tickets import TICKET_COLUMNS, ticket_decisions, ticket_requests
from ticketflow.sources.candidates import bind_candidates
from ticketflow.sources.tables import TriageInputs


class TriagePass:
    def __init__(
        self,
        inputs: TriageInputs,
        cfg: TriageConfig | None = None,
        as_of: datetime = DEFAULT_AS_OF,
        run_id: str = DEFAULT_RUN_ID,
        decisions: DataFrame | None = None,
        acted_rows: DataFrame | None = None,
        ctx: A.PassContext | None = None,
    ):
        self.inputs = inputs
        self.cfg = cfg or TriageConfig()
        self.as_of = as_of
        self.run_id = run_id
        self._decisions = decisions
        self._acted_rows = acted_rows
        cfg = self.cfg
        codes = inputs.codes
        self.ctx = ctx or A.PassContext(
            cfg=cfg,
            as_of=as_of,
            run_id=run_id,
            support=support_user_of(inputs.support_user),
            functional_id=code_column(codes, *cfg.close_functional),
            subject_id=code_column(codes, *cfg.close_subject),
            template_id=code_column(codes, *cfg.warning_template),
        )

    def with_stored(self, decisions: DataFrame | None, acted_rows: DataFrame | None) -> "TriagePass":
        """The same pass, reading the given intermediate tables from storage."""
        return TriagePass(self.inputs, self.cfg, self.as_of, self.run_id, decisions, acted_rows, self.ctx)

    # -- intermediate tables -------------------------------------------------------------------

    @cached_property
    def rows(self) -> DataFrame:
        """Labelled candidate rows with a real, normalized id (malformed ids raise)."""
        return routed_rows(bind_candidates(self.inputs.candidates), self.cfg)

    @property
    def requests(self) -> DataFrame:
        """One row per ticket named by labelled rows, active or not: what its rows ask for."""
        return ticket_requests(self.rows)

    @property
    def decisions(self) -> DataFrame:
        if self._decisions is not None:
            return self._decisions
        listed, _ = split_by_keys(self.inputs.incidents, self.rows, "incident_id")
        return ticket_decisions(self.requests, listed, self.inputs.phone_calls, self.cfg)

    @property
    def hot_tickets(self) -> DataFrame:
        """Tickets holding a large share of the list (at most ``1 / hot_share`` of them)."""
        cfg = self.cfg
        return hot_keys_from_counts(self.decisions, "incident_id", "listed_rows", cfg.hot_share, cfg.hot_min_rows)

    @property
    def acted_rows(self) -> DataFrame:
        """Phase 2-4 rows of open tickets, with the ticket fields their outputs need.

        The one many-to-one join of the pass; hot tickets are joined by broadcast.
        """
        if self._acted_rows is not None:
            return self._acted_rows
        cfg = self.cfg
        open_tickets = self.decisions.where(F.col("active") & ~F.col("closed")).select(
            "incident_id", "responsible_contact_id", "primary_contact_id"
        )
        hot = self.hot_tickets
        rows = self.rows.where(F.col("phase").isin(2, 3, 4)).select(
            "seq", "incident_id", "selection_type", "phase", "wants_call"
        )
        return join_split_hot(rows, open_tickets, "incident_id", hot)

    # -- outputs -------------------------------------------------------------------------------

    @property
    def closures(self) -> DataFrame:
        return A.closures(self.decisions, self.ctx)

    @property
    def soft_closes(self) -> DataFrame:
        return A.soft_closes(self.acted_rows, self.ctx)

    @property
    def activations(self) -> DataFrame:
        return A.activations(self.acted_rows, self.ctx)

    @property
    def comments(self) -> DataFrame:
        return A.comments(self.acted_rows, self.ctx)

    @property
    def emails(self) -> DataFrame:
        return A.warning_emails(self.acted_rows, self.ctx)

    @property
    def warning_notes(self) -> DataFrame:
        return A.warning_notes(self.acted_rows, self.ctx)

    @property
    def warning_stamps(self) -> DataFrame:
        return A.warning_stamps(self.acted_rows, self.ctx)

    @property
    def new_calls(self) -> DataFrame:
        return A.new_calls(self.decisions, self.ctx)

    @property
    def blocked_calls(self) -> DataFrame:
        return A.blocked_call_requests(self.decisions, self.acted_rows, self.hot_tickets)

    @property
    def notes(self) -> DataFrame:
        return A.note_log(self.closures, self.comments, self.warning_notes)

    @property
    def actions(self) -> DataFrame:
        return A.action_ledger(self.decisions, self.acted_rows, self.cfg)

    @property
    def incidents_next(self) -> DataFrame:
        return apply_decisions(
            self.inputs.incidents, self.decisions, self.cfg, self.as_of,
            self.ctx.functional_id, self.ctx.subject_id, self.inputs.by_id,
        )

    def outputs(self) -> dict[str, DataFrame]:
        """Every stored output of a pass by table name."""
        return {
            "actions": self.actions,
            "closures": self.closures,
            "comments": self.comments,
            "emails": self.emails,
            "notes": self.notes,
            "warning_stamps": self.warning_stamps,
            "new_calls": self.new_calls,
            "incidents_next": self.incidents_next,
        }

    def check_before_write(self) -> None:
        """Fail before any write: a malformed id, or a warning due with no support account."""
        from ticketflow.sources.candidates import validate_candidates

        validate_candidates(self.inputs.candidates)
        if self.ctx.support is None and self.warning_due():
            raise ValueError(A.NO_SUPPORT_USER)

    def warning_due(self) -> bool:
        return bool(self.acted_rows.where(F.col("phase") == 3).limit(1).count())


__all__ = ["TriagePass", "TICKET_COLUMNS"]
