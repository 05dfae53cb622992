"""Read the input tables of a triage pass with their declared schemas.

Each table is ``{folder}/{name}.parquet``, unless the session names a catalog table for it in
``ticketflow.table.{name}`` (for example ``--conf ticketflow.table.incidents=tickets.incidents``).
The ticket table is the one worth keeping in the catalog: stored bucketed by ``incident_id``
(``save_ticket_table``), it is joined by the per-ticket decisions and by the next snapshot without
being shuffled, and only the much smaller per-ticket summaries move.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas

TABLE_SETTING = "ticketflow.table.{name}"


def catalog_table_of(spark: SparkSession, name: str) -> str | None:
    """The catalog table the session names for input ``name``, if any."""
    return spark.conf.get(TABLE_SETTING.format(name=name), None) or None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Input ``name``: the catalog table the session names for it, else ``{folder}/{name}.parquet``."""
    schema = schemas.INPUTS[name]
    table = catalog_table_of(spark, name)
    if table is not None:
        df = spark.table(table)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def save_ticket_table(spark: SparkSession, incidents: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Store ``incidents`` as catalog table ``table``, bucketed and sorted by ``incident_id``.

    ``buckets`` defaults to ``spark.sql.shuffle.partitions``: the per-ticket summaries a pass joins
    with the tickets are hash-partitioned into that many parts, so with equal counts neither side
    of those joins is shuffled again. A different count still leaves the ticket table in place and
    re-partitions only the summaries.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [f.name for f in schemas.INCIDENTS.fields]
    (
        incidents.select(*cols).repartition(n, "incident_id")
        .write.mode("overwrite").bucketBy(n, "incident_id").sortBy("incident_id").saveAsTable(table)
    )
    return spark.table(table)


@dataclass(frozen=True)
class TriageInputs:
    """The DataFrames a triage pass reads. ``by_id`` says that the tickets are stored bucketed, so that joins don't move them."""

    candidates: DataFrame
    incidents: DataFrame
    phone_calls: DataFrame
    support_user: DataFrame
    codes: DataFrame
    by_id: bool = False

    def with_(self, **changes) -> "TriageInputs":
        return replace(self, **({"by_id": False} if "incidents" in changes else {}), **changes)


def read_inputs(spark: SparkSession, folder: str) -> TriageInputs:
    """The five tables of a pass, read from one folder of parquet tables (or the catalog)."""
    return TriageInputs(
        candidates=read_table(spark, folder, "candidates"),
        incidents=read_table(spark, folder, "incidents"),
        phone_calls=read_table(spark, folder, "phone_calls"),
        support_user=read_table(spark, folder, "support_user"),
        codes=read_table(spark, folder, "codes"),
        by_id=catalog_table_of(spark, "incidents") is not None,
    )
