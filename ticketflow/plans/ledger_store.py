"""The stored action ledger: cleaned once, then merged into one run at a time.

The ledger is a parquet table partitioned by ``run_id``. A merge rewrites only the partition of
the merged run (dynamic partition overwrite), staged through a separate folder because Spark does
not overwrite a table it is reading. Merging the same pass twice leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.operators.ledger import distinct_ledger, ledger_rows, not_yet_recorded
from ticketflow.workspace import exists

#: Tasks that write one run of the ledger.
WRITERS = 16
LEDGER_COLUMNS = [f.name for f in schemas.ACTION_LOG.fields]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows of a run together, but a large run in ``WRITERS`` tasks and files."""
    return rows.repartition("run_id", F.pmod(F.xxhash64("seq"), F.lit(WRITERS)))


def write_clean_ledger(spark: SparkSession, action_log: DataFrame, path: str) -> DataFrame:
    """Write the ledger with copies collapsed; rewriting gives the same rows."""
    _dealt(distinct_ledger(action_log)).write.mode("overwrite").partitionBy("run_id").parquet(path)
    return read_ledger(spark, path)


def _overwrite_runs(spark: SparkSession, rows: DataFrame, path: str, stage: str) -> None:
    rows.write.mode("overwrite").parquet(stage)
    (
        _dealt(spark.read.parquet(stage).select(*LEDGER_COLUMNS))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id").parquet(path)
    )


def merge_actions(
    spark: SparkSession, ledger_path: str, actions: DataFrame, run_id: str, at: datetime, action_log: DataFrame | None = None
) -> DataFrame:
    """Upsert a pass's actions as run ``run_id``: rows with the same (run_id, seq, action) are
    replaced, others added; no other run is touched. Creates the ledger from ``action_log``
    (copies collapsed) when it does not exist yet."""
    if not exists(spark, ledger_path):
        if action_log is None:
            raise ValueError("no ledger at the path and no action_log to start from")
        write_clean_ledger(spark, action_log, ledger_path)
    ledger = read_ledger(spark, ledger_path)
    new = ledger_rows(actions, run_id, at)
    kept = ledger.where(F.col("run_id") == F.lit(run_id)).join(
        new.select("seq", "action"), ["seq", "action"], "left_anti"
    )
    _overwrite_runs(spark, kept.select(*LEDGER_COLUMNS).unionByName(new.select(*LEDGER_COLUMNS)), ledger_path, ledger_path.rstrip("/") + "__stage")
    return read_ledger(spark, ledger_path)


def append_missing(
    spark: SparkSession, ledger_path: str, expected: DataFrame, run_id: str, at: datetime, action_log: DataFrame | None = None,
    perform: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Record the expected actions of ``run_id`` that the ledger lacks; returns those actions.

    The missing set is stored before the ledger changes, so the returned rows stay what they were.
    ``perform`` carries them out before they are recorded. It also gets the number of the run's actions recorded so
    far, which stays the same when a stopped attempt is repeated.
    """
    if not exists(spark, ledger_path):
        if action_log is None:
            raise ValueError("no ledger at the path and no action_log to start from")
        write_clean_ledger(spark, action_log, ledger_path)
    missing_path = ledger_path.rstrip("/") + f"__missing/{run_id}"
    missing = not_yet_recorded(expected, read_ledger(spark, ledger_path), run_id)
    missing.write.mode("overwrite").parquet(missing_path)
    stored = spark.read.parquet(missing_path)
    if perform and stored.take(1):
        perform(stored, read_ledger(spark, ledger_path).where(F.col("run_id") == F.lit(run_id)).count())
    merge_actions(spark, ledger_path, stored, run_id, at)
    return stored
