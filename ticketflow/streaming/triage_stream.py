"""Triage candidates as they arrive.

A row's decision depends on its place in the list, not on when it arrives: it acts unless an earlier position closed
its ticket, and the first position that asks for a call books it unless the ticket has one. Per ticket that takes two
facts, the smallest position that closes it and the smallest that asks for a call. Both only ever fall as rows arrive, in
whatever order or grouping, so a late row can withdraw what later positions had been given.

A micro-batch stores its rows and its tickets' facts in folders named by its batch id and reads nothing of earlier ones:
its work doesn't grow with the stream, and a batch that is replayed after a failure replaces its own attempt. The
output tables merge the facts of all batches when they are read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.config import DEFAULT_AS_OF, DEFAULT_RUN_ID, TriageConfig
from ticketflow.operators.lookups import existing_calls
from ticketflow.operators.routing import active_tickets, routed_rows
from ticketflow.operators.skew import hot_keys_from_counts, join_split_hot
from ticketflow.operators.tickets import TICKET_COLUMNS
from ticketflow.plans.triage import TriagePass
from ticketflow.sources.candidates import bind_candidates
from ticketflow.sources.tables import TriageInputs
from ticketflow.workspace import exists

STREAM_TABLES = ["actions", "closures", "comments", "emails", "notes", "warning_stamps", "new_calls"]


class TriageStream:
    """Triage of an arriving list whose outcome depends only on the rows that have arrived."""

    def __init__(
        self,
        spark: SparkSession,
        lookups: TriageInputs,
        root: str,
        cfg: TriageConfig | None = None,
        as_of: datetime = DEFAULT_AS_OF,
        run_id: str = DEFAULT_RUN_ID,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = TriagePass(lookups, cfg, as_of, run_id)
        self.cfg = self.base.cfg

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's eligible rows, and for each of their tickets the positions that close it or ask for a call."""
        cfg, inputs = self.cfg, self.base.inputs
        rows = routed_rows(bind_candidates(batch), cfg)
        facts = rows.groupBy("incident_id").agg(
            F.count(F.lit(1)).alias("listed_rows"),
            F.min(F.when(F.col("phase") == 1, F.col("seq"))).alias("close_seq"),
            F.min(F.when(F.col("wants_call"), F.struct("seq", "selection_type"))).alias("call_request"),
        )
        tickets = (
            facts.join(active_tickets(inputs.incidents, cfg, *TICKET_COLUMNS), "incident_id")
            .join(existing_calls(inputs.phone_calls), "incident_id", "left")
            .withColumn("existing_calls", F.coalesce("existing_calls", F.lit(0)))
        )
        tickets.write.mode("overwrite").parquet(f"{self.root}/tickets/batch_id={batch_id}")
        acting = rows.where(F.col("phase").isin(2, 3, 4)).select("seq", "incident_id", "selection_type", "phase", "wants_call")
        acting.write.mode("overwrite").parquet(f"{self.root}/rows/batch_id={batch_id}")

    def current_pass(self) -> TriagePass:
        """The pass that all rows so far amount to."""
        cfg = self.cfg
        known = F.max_by(F.struct("existing_calls", *TICKET_COLUMNS), "batch_id").alias("ticket")
        early = F.col("close_seq").isNull() | (F.col("call_request.seq") < F.col("close_seq"))
        decisions = (
            self.spark.read.parquet(f"{self.root}/tickets").groupBy("incident_id")
            .agg(F.sum("listed_rows").alias("listed_rows"), F.min("close_seq").alias("close_seq"),
                 F.min("call_request").alias("call_request"), known)
            .select("incident_id", "listed_rows", "close_seq", F.when(early, F.col("call_request")).alias("call_request"), "ticket.*")
            .withColumn("active", F.lit(True))
            .withColumn("closed", F.col("close_seq").isNotNull())
            .withColumn("call_allowed", F.col("existing_calls") == 0)
        )
        hot = hot_keys_from_counts(decisions, "incident_id", "listed_rows", cfg.hot_share, cfg.hot_min_rows)
        tickets = decisions.select("incident_id", "close_seq", "responsible_contact_id", "primary_contact_id")
        acted = join_split_hot(self.spark.read.parquet(f"{self.root}/rows").drop("batch_id"), tickets, "incident_id", hot)
        return self.base.with_stored(decisions, acted.where("close_seq is null or seq < close_seq").drop("close_seq"))

    def run(self, source_path: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Start the stream over parquet files at ``source_path`` (a folder or glob)."""
        reader = self.spark.readStream.schema(schemas.CANDIDATES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (
            reader.parquet(source_path).writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def table(self, name: str) -> DataFrame:
        """One of STREAM_TABLES, as the rows so far have it; None for tables other than actions before the first batch."""
        if not exists(self.spark, f"{self.root}/tickets"):
            return self.spark.createDataFrame([], schemas.ACTIONS) if name == "actions" else None
        return getattr(self.current_pass(), name)
