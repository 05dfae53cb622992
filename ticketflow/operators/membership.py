"""Rows chosen by a large set of keys without moving the rows that have none of them.

A join moves every row of both tables, wide ones too. Here each key of the set marks one of ``BITS`` places by its hash,
and the marks, 64 to a number, are broadcast: ``BITS / 64`` short rows at most, however many keys there are. Rows whose place
is free surely have none of the keys. The others may have one, which an ordinary join then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def _place(key: str) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(BITS - 1))


def split_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may have a ``key`` of ``keys``, and those that surely have none. Nulls may be in either part."""
    marks = (keys.select(_place(key).alias("__place")).groupBy(F.shiftright("__place", 6).alias("__word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(__place & 63 as int)))").alias("__bits")))
    marked = df.withColumn("__word", F.shiftright(_place(key), 6)).join(F.broadcast(marks), "__word", "left")
    hit = F.coalesce(F.getbit("__bits", _place(key).bitwiseAND(F.lit(63)).cast("int")), F.lit(0)) == 1
    return marked.where(hit).select(*df.columns), marked.where(~hit).select(*df.columns)


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``keys``."""
    doubtful, free = split_by_keys(df, keys, key)
    return free.unionByName(doubtful.join(keys.select(key), key, "left_anti").select(*df.columns))
