"""Constants and texts of a triage pass.

The routing labels, audit-subject tags and messages are deployment data; all of them live in
``TriageConfig`` so a caller can change them without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The all-zero UUID: means "no id" wherever an id is expected.
NIL = "00000000-0000-0000-0000-000000000000"

# Reference time of a pass when the caller gives none.
DEFAULT_AS_OF = datetime(2024, 2, 29, 12, 0, 0, tzinfo=timezone.utc)

# Run id of a pass started at DEFAULT_AS_OF.
DEFAULT_RUN_ID = "run-20240229T120000Z"

# Action names by phase, in the order a batch pass runs them.
ACTIONS = {1: "auto_close", 2: "soft_close", 3: "warn", 4: "activate", 5: "call"}


@dataclass(frozen=True)
class TriageConfig:
    """Labels, texts and tags of a triage pass.

    The three reserved labels route candidates to phases 1-3; any other non-empty label routes to
    phase 4 (activation, plus a call when the candidate asks for one). Matching is exact and
    case-sensitive.
    """

    # Reserved selection labels, phases 1, 2 and 3.
    close_label: str = "BusinessProcessClient"
    soft_close_label: str = "ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays"
    warn_label: str = "ThirdOrFourthPriorityAwaitClientCheckMoreFourDays"

    # Service tag written into every audit subject.
    service_tag: str = "TicketTriage"

    # Texts of an automatic close (phase 1).
    close_comment: str = "Ticket closed automatically: no confirmation from the user for a long time."
    close_reason: str = "Client business process"
    close_resolution_subject: str = "Ticket closed automatically"
    close_status: str = "ProblemSolved"
    close_problem_side: str = "Client"
    close_functional: tuple[str, str] = ("functional", "BusinessProcess")
    close_subject: tuple[str, str] = ("subject", "BusinessProcesses")

    # Texts of a soft close (phase 2).
    soft_close_comment: str = (
        "The client did not confirm within 5 working days that the ticket is still relevant."
    )
    soft_close_note_suffix: str = ' The ticket was given the status "Closed".'

    # Texts of a closing warning (phase 3).
    warning_note: str = '*WEB* Email sent: "Support is waiting for the ticket to be marked as solved"'
    warning_template: tuple[str, str] = ("email_template", "ClosingWarning")

    # Texts of an activation (phase 4).
    activate_comment: str = "Ticket activated because its comments are no longer current."

    # Texts of a new phone call (phase 5).
    call_title_prefix: str = "Contact needed about ticket: "
    call_comment: str = (
        "This call request was created automatically. "
        "Get in touch about the ticket and update its status."
    )

    # Internal workflow states written by the pass.
    closed_state: str = "Closed"
    awaiting_state: str = "Awaiting"
    resolved_state_code: str = "Resolved"
    active_state_code: str = "Active"

    # Hot-ticket handling: a ticket holding at least this share of candidate rows (and at least
    # hot_min_rows rows) is joined by broadcast instead of by shuffle. At most 1 / hot_share
    # tickets can qualify, which bounds what is broadcast.
    hot_share: float = 0.001
    hot_min_rows: int = 10_000

    @property
    def reserved_labels(self) -> list[str]:
        return [self.close_label, self.soft_close_label, self.warn_label]
