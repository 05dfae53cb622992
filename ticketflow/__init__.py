"""ticketflow: support-ticket triage as Spark DataFrame jobs.

A triage pass takes a labelled candidate list, the ticket table, existing phone calls, the acting
support account and a few coded reference values, and decides per candidate whether to close the
ticket, mark it closed, warn the client, reactivate it or book a follow-up call. Every decision is
returned (or stored) as rows of DataFrames: closures, comments, emails, notes, warning stamps, new
calls, the action ledger and the next ticket snapshot.
"""

from ticketflow.config import TriageConfig

__all__ = ["TriageConfig"]
__version__ = "0.1.0"
