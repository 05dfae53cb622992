"""Running counts of the action ledger, kept up to date as ledger rows arrive.

Ledger rows arrive with copies and late rows. The stream keeps the set of distinct ledger rows as
a stored table: each micro-batch drops rows already stored (matched on run, seq and action, which
identify a recorded action) and writes the new ones into a folder named by its batch id, so a
replayed batch replaces its own attempt. Rows are laid out by run, so that a batch is compared only with
stored rows of about the runs it holds, not with the whole ledger. Counts per (run, action) are aggregations of that table;
late rows land in their own run however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.operators.ledger import LEDGER_KEY
from ticketflow.workspace import exists


RUN_PARTS = 256


def run_part():
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_PARTS)).cast("int")


class LedgerCounts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/rows"

    def _stored_before(self, batch_id: int) -> DataFrame | None:
        if not exists(self.spark, self.rows_path):
            return None
        return self.spark.read.parquet(self.rows_path).where(F.col("batch_id") < F.lit(batch_id))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(LEDGER_KEY)
        seen = self._stored_before(batch_id)
        if seen is not None:
            parts = [r[0] for r in batch.select(run_part()).distinct().collect()]  # at most RUN_PARTS
            new = new.join(seen.where(F.col("run_part").isin(parts)).select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
        new.withColumn("run_part", run_part()).write.mode("overwrite").partitionBy("run_part").parquet(f"{self.rows_path}/batch_id={batch_id}")

    def run(self, source_path: str, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(schemas.ACTION_LOG)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return (
            reader.parquet(source_path).writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True).start()
        )

    def counts(self) -> DataFrame:
        """Distinct ledger rows and distinct tickets per (run_id, action), over all stored rows."""
        if not exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], "run_id string, action string, actions bigint, tickets bigint")
        return (
            self.spark.read.parquet(self.rows_path)
            .groupBy("run_id", "action")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("incident_id").alias("tickets"))
        )
