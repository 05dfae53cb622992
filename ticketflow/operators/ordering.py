"""Dense row numbers in a global order without a single-task window.

A plain ``row_number()`` over the whole table runs in one task. ``number_rows`` groups rows into
buckets by a prefix of the leading sort key (a bucket holds a contiguous key range), numbers them
inside each bucket with a partitioned window and shifts each bucket by the rows of all earlier
ones; it suits keys whose prefixes spread evenly, such as random UUIDs. ``number_rows_stored``
range-partitions on sampled bounds instead and is balanced for any key distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.workspace import PACKED


def number_rows(df: DataFrame, order: list[str], name: str = "seq", prefix_chars: int = 3) -> DataFrame:
    """Add ``name`` = 0, 1, ... in ascending ``order`` (the first column must be a string)."""
    bucket = F.substring(F.col(order[0]), 1, prefix_chars)
    keyed = df.withColumn("__bucket", bucket)
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(F.col("__bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (
        keyed.withColumn("__i", F.row_number().over(inside) - 1)
        .join(offsets, keyed["__bucket"].eqNullSafe(offsets["__bucket"]))
        .select(*[keyed[c] for c in df.columns], (F.col("__offset") + F.col("__i")).cast("long").alias(name))
    )


def number_rows_stored(
    df: DataFrame, order: list[str], stage_path: str, name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 0, 1, ... in ascending ``order``, balanced for any key distribution.

    Rows are range-partitioned on the sort columns (bounds come from a sample, so a crowded key
    prefix is split like any other range), sorted inside each partition and given their position
    there. That is written to ``stage_path`` so that the partition sizes and the positions come
    from the same stored partitions; each partition is then shifted by the rows of all earlier
    partitions, from a table with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    part = F.spark_partition_id().cast("long")
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .select("*", part.alias("__part"), (F.monotonically_increasing_id() - part * F.lit(1 << 33)).alias("__i"))
    )
    staged.write.mode("overwrite").parquet(stage_path, compression=PACKED)
    stored = spark.read.parquet(stage_path)
    sizes = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return stored.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.col("__offset") + F.col("__i")).cast("long").alias(name)
    )
