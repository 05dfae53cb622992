"""Joins that stay balanced when one key holds a large share of the rows.

One ticket can fill a large share of the candidate list. In a shuffle join all rows of a key go to
one task, so such a ticket would make one task as large as a third of the job. The joins here split
the left side: rows of hot keys meet a broadcast copy of the right side's hot rows (no shuffle of
the hot rows at all), the remaining rows take the ordinary shuffle join.

A key is hot when it holds at least ``share`` of all rows and at least ``min_rows`` rows. No more
than ``1 / share`` keys can be that large, which bounds the broadcast side whatever the data size,
provided the right side has at most one row per key (every lookup here does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys_from_counts(counts: DataFrame, key: str, rows_col: str, share: float, min_rows: int) -> DataFrame:
    """Keys of a per-key count table that reach the hot threshold (at most ``1 / share`` rows)."""
    total = counts.select(F.sum(rows_col).alias("t")).scalar()
    threshold = F.greatest(F.lit(min_rows).cast("double"), F.lit(share) * total)
    return counts.where(F.col(rows_col) >= threshold).select(key)


def hot_keys(df: DataFrame, key: str, share: float, min_rows: int) -> DataFrame:
    """Hot keys of ``df``; one aggregation with map-side combine, so the hot key costs nothing."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    return hot_keys_from_counts(counts, key, "__rows", share, min_rows)


MAX_LISTED_HOT_KEYS = 10_000


def _join_spread(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """The plain join, with left rows that have no key spread over all tasks: they match nothing, and
    would otherwise all go to one."""
    if how != "left":
        return left.join(right, key, how)
    plain = [c for c, kind in left.dtypes if c != key and not kind.startswith(("array", "map", "struct"))]
    spread = F.when(F.col(key).isNull(), F.xxhash64(*plain)).otherwise(F.lit(0)) if plain else F.lit(0)
    return (left.withColumn("__spread", spread.cast("long"))
            .join(right.withColumn("__spread", F.lit(0).cast("long")), [key, "__spread"], how).drop("__spread"))


def join_split_hot(left: DataFrame, right: DataFrame, key: str, hot: DataFrame, how: str = "inner") -> DataFrame:
    """``left.join(right, key, how)`` with hot keys of ``left`` served by a broadcast join.

    ``right`` must hold at most one row per key; ``hot`` is a bounded key set such as
    ``hot_keys`` returns. ``how`` is ``inner`` or ``left``.

    The hot keys are fetched once (at most ``1 / share`` of them, checked against
    ``MAX_LISTED_HOT_KEYS``) and split the rows with a set-membership filter; with no hot key the
    join is a plain join. A larger key set stays a broadcast table joined semi and anti.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    listed = [r[0] for r in hot.select(key).where(F.col(key).isNotNull()).distinct()
              .limit(MAX_LISTED_HOT_KEYS + 1).collect()]
    if not listed:
        return _join_spread(left, right, key, how)
    if len(listed) <= MAX_LISTED_HOT_KEYS:
        is_hot = F.col(key).isin(listed)
        left_hot = left.where(is_hot)
        left_cold = left.where(F.coalesce(~is_hot, F.lit(True)))
        right_hot = F.broadcast(right.where(is_hot))
    else:
        hot_set = F.broadcast(hot.select(key).distinct())
        left_hot = left.join(hot_set, key, "left_semi")
        left_cold = left.join(hot_set, key, "left_anti")
        right_hot = F.broadcast(right.join(hot_set, key, "left_semi"))
    return left_hot.join(right_hot, key, how).unionByName(_join_spread(left_cold, right, key, how))
