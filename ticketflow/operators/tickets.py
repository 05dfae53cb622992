"""Per-ticket decisions of a batch pass.

A batch pass runs its phases one after another, each over the whole list in ``seq`` order. Under
that order every decision a ticket needs depends only on which phases its rows ask for:

* an eligible phase-1 row closes the ticket (the first such row, by ``seq``), and a closed ticket
  is skipped by phases 2-5;
* phases 2-4 act on every row of an open ticket;
* a call goes with the first flagged phase-4 row, unless the ticket already has a call.

So the pass first aggregates the list per ticket (partial aggregation before the shuffle, which
keeps a ticket that fills a third of the list as cheap as any other) and joins that summary with
the ticket table one-to-one. The per-row outputs then need a single many-to-one join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.config import TriageConfig
from ticketflow.operators.lookups import existing_calls
from ticketflow.operators.routing import active_tickets

TICKET_COLUMNS = ["ticket_number", "state_internal", "responsible_contact_id", "primary_contact_id"]


def ticket_requests(rows: DataFrame) -> DataFrame:
    """One row per ticket named by labelled rows: what its rows ask for."""
    phase = F.col("phase")
    return rows.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("listed_rows"),
        F.min(F.when(phase == 1, F.col("seq"))).alias("close_seq"),
        F.min(F.when(F.col("wants_call"), F.struct("seq", "selection_type"))).alias("call_request"),
        F.bool_or(phase == 2).alias("has_soft_close"),
        F.bool_or(phase == 3).alias("has_warn"),
        F.bool_or(phase == 4).alias("has_activate"),
    )


def ticket_decisions(requests: DataFrame, incidents: DataFrame, phone_calls: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Every requested ticket with its decisions, the ticket fields the outputs need and its calls.

    ``active`` marks tickets whose state is exactly the active one; only they are acted on. Tickets
    that are unknown or inactive stay in the table (with ``active`` false) so that the same table
    also gives every ticket's row count, which the hot-ticket split needs. Both joins are
    one-to-one on ``incident_id``, so no key is hotter than another.
    """
    active = active_tickets(incidents, cfg, *TICKET_COLUMNS).withColumn("active", F.lit(True))
    j = (
        requests.join(active, "incident_id", "left")
        .join(existing_calls(phone_calls), "incident_id", "left")
        .withColumn("active", F.coalesce(F.col("active"), F.lit(False)))
        .withColumn("existing_calls", F.coalesce(F.col("existing_calls"), F.lit(0)))
    )
    closed = F.col("active") & F.col("close_seq").isNotNull()
    return j.withColumn("closed", closed).withColumn(
        "call_allowed", F.col("active") & ~closed & (F.col("existing_calls") == 0)
    )
