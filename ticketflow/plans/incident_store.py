"""A ticket table updated in place.

The store is a parquet table partitioned into hash buckets of ``incident_id``. A merge rewrites only the
buckets that hold a changed ticket (dynamic partition overwrite). New bucket contents are staged first,
because Spark does not overwrite a table it is reading.

Buckets hold at most about ``BUCKET_ROWS`` tickets, however large the table grows: a bucket beyond that hands
part of its tickets to a new one, and no other bucket is touched. A bucket is named by the last binary digits
of its tickets' hashes. A ticket belongs to the existing bucket that matches the most digits, so the folders
themselves say where every ticket is. A new bucket counts as soon as its folder appears; copies that a stopped
split left in the old one are ignored from then on.
"""

from __future__ import annotations

import math
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ticketflow import schemas
from ticketflow.operators.membership import split_by_keys, without_keys
from ticketflow.operators.snapshot import SNAPSHOT_COLUMNS, changed_column_counts
from ticketflow.workspace import PACKED, exists

BUCKET_ROWS = 1_000_000
STORED = StructType([*schemas.INCIDENTS.fields, StructField("bucket", IntegerType())])


def ticket_hash() -> Column:
    return F.xxhash64("incident_id").bitwiseAND(F.lit((1 << 30) - 1)).cast("int")


def bucket_names(table: DataFrame) -> set[int]:
    return {int(re.search(r"/bucket=(\d+)/", file)[1]) for file in table.inputFiles()}


def bucket_of(names: set[int]) -> Column:
    """The bucket of a ticket, looked up by the last digits of its hash."""
    digits = max(names, default=0).bit_length()

    def closest(end: int) -> int:
        while end and end not in names:
            end -= 1 << (end.bit_length() - 1)
        return end

    places = ",".join(str(closest(end)) for end in range(1 << digits))
    return F.get(F.split(F.lit(places), ",").cast("array<int>"), ticket_hash().bitwiseAND(F.lit((1 << digits) - 1)))


def read_buckets(spark: SparkSession, path: str) -> tuple[DataFrame, Column]:
    """The stored tickets with their bucket, and the expression that finds the bucket of any ticket."""
    table = spark.read.schema(STORED).parquet(path)
    home = bucket_of(bucket_names(table))
    return table.where(F.col("bucket") == home), home


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return read_buckets(spark, path)[0].select(*SNAPSHOT_COLUMNS)


def create_store(spark: SparkSession, incidents: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    digits = max(0, math.ceil(math.log2(max(1, 2 * incidents.count() / bucket_rows))))
    (
        incidents.select(*SNAPSHOT_COLUMNS).withColumn("bucket", ticket_hash().bitwiseAND(F.lit((1 << digits) - 1)))
        .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path, compression=PACKED)
    )
    return read_store(spark, path)


def replace_buckets(rows: DataFrame, path: str, stage: str) -> None:
    """Put ``rows`` in place of the buckets that they name."""
    rows.select(*SNAPSHOT_COLUMNS, "bucket").write.parquet(stage, compression=PACKED)
    (
        rows.sparkSession.read.schema(STORED).parquet(stage).repartition("bucket")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path, compression=PACKED)
    )


def split_large_buckets(spark: SparkSession, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Split buckets until none holds more than ``bucket_rows`` tickets. Each round halves all that are too large."""
    while True:
        stored, _ = read_buckets(spark, path)
        # Where a ticket goes if its bucket splits at the lowest digit in which its hash differs from the bucket's name.
        rest = ticket_hash() - F.col("bucket")
        stored = stored.withColumn("next", F.col("bucket") + rest.bitwiseAND(-rest))
        large = stored.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket")
        parts = stored.join(F.broadcast(large), "bucket").where("next != bucket").groupBy("bucket", "next").count()
        # One row per bucket that is too large.
        chosen = parts.groupBy("bucket").agg(F.max_by("next", F.struct("count", "next")).alias("new")).collect()
        if not chosen:
            return
        stage = f"{path.rstrip('/')}__stage/{uuid.uuid4().hex}"
        plan = F.broadcast(spark.createDataFrame(chosen, "bucket int, new int"))
        moving = stored.join(plan, "bucket")
        # The new buckets first: a stop between the two steps leaves ignored copies, never a gap.
        replace_buckets(moving.where("next = new").drop("bucket").withColumnRenamed("new", "bucket"), path, f"{stage}/new")
        replace_buckets(read_buckets(spark, path)[0].join(plan, "bucket"), path, f"{stage}/old")


def add_tickets(spark: SparkSession, path: str, incidents: DataFrame, bucket_rows: int = BUCKET_ROWS) -> None:
    """Add the tickets that the store doesn't hold yet; those that it holds stay as they are. Safe to repeat."""
    stored, home = read_buckets(spark, path)
    new = incidents.select(*SNAPSHOT_COLUMNS).join(stored.select("incident_id"), "incident_id", "left_anti").select(*SNAPSHOT_COLUMNS)
    new.withColumn("bucket", home).repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path, compression=PACKED)
    split_large_buckets(spark, path, bucket_rows)


def row_marks(tickets: DataFrame) -> DataFrame:
    """incident_id and 128 bits that tell the versions of a ticket apart. Hashes skip nulls, so their places count too."""
    values = [*SNAPSHOT_COLUMNS, *[F.col(c).isNull() for c in SNAPSHOT_COLUMNS]]
    return tickets.select("incident_id", F.xxhash64(*values).alias("m1"), F.xxhash64(F.lit(1), *values).alias("m2"))


def upsert(spark: SparkSession, path: str, updated: DataFrame) -> DataFrame:
    """Merge ``updated`` (full rows of existing tickets) into the store at ``path``.

    Returns one row per ticket that changed, with the number of changed columns. Tickets absent
    from the store are not inserted (see ``add_tickets``); no ticket is deleted. A second merge of the
    same rows changes nothing and returns no rows. Only changed tickets are moved whole to be compared.
    """
    if not exists(spark, path):
        raise ValueError(f"no ticket store at {path}")
    stage = f"{path.rstrip('/')}__stage/{uuid.uuid4().hex}"
    current, home = read_buckets(spark, path)
    updated = updated.select(*SNAPSHOT_COLUMNS)
    marks = row_marks(updated).join(row_marks(current).withColumnsRenamed({"m1": "n1", "m2": "n2"}), "incident_id")
    marks.where("m1 != n1 or m2 != n2").select("incident_id").write.parquet(f"{stage}/differing", compression=PACKED)
    differing = spark.read.parquet(f"{stage}/differing")
    split_by_keys(updated, differing, "incident_id")[0].write.parquet(f"{stage}/updated", compression=PACKED)
    updated = spark.read.parquet(f"{stage}/updated")
    changes = changed_column_counts(split_by_keys(current, differing, "incident_id")[0].select(*SNAPSHOT_COLUMNS), updated)
    changes.write.mode("overwrite").parquet(f"{stage}/changes", compression=PACKED)
    changed = spark.read.parquet(f"{stage}/changes").select("incident_id")
    touched = changed.select(home.alias("bucket")).distinct()
    new_rows = updated.join(changed, "incident_id", "left_semi")
    # Bucket contents: unchanged tickets of touched buckets plus the new versions.
    keep = without_keys(current.join(F.broadcast(touched), "bucket", "left_semi"), changed, "incident_id")
    replace_buckets(keep.select(*SNAPSHOT_COLUMNS, "bucket").unionByName(new_rows.withColumn("bucket", home)), path, f"{stage}/buckets")
    return spark.read.parquet(f"{stage}/changes")


def restore_warning_stamps(spark: SparkSession, path: str, action_log: DataFrame) -> DataFrame:
    """Raise stored warning times to the last warning that the ledger records; the tickets changed.

    Returns incident_id, old_warned_at, warned_at. A time only ever moves forward, so repeated, late and reordered ledger
    rows do no harm, and a second run finds nothing. Tickets unknown to the store are left out.
    """
    warnings = action_log.where("action = 'warn'")
    last = warnings.groupBy("incident_id").agg(F.max("logged_at").alias("last"))
    warned = split_by_keys(read_store(spark, path), warnings, "incident_id")[0]
    found = f"{path.rstrip('/')}__restored/{uuid.uuid4().hex}"
    warned.join(last, "incident_id").where("warned_at is null or warned_at < last").write.parquet(found, compression=PACKED)
    late = spark.read.parquet(found)
    upsert(spark, path, late.withColumn("warned_at", F.col("last")))
    return late.select("incident_id", F.col("warned_at").alias("old_warned_at"), F.col("last").alias("warned_at"))
