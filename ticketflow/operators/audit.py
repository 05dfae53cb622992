"""Reproducible samples of a pass's actions for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_actions(actions: DataFrame, n: int = 50, salt: str = "audit") -> DataFrame:
    """Per action kind, the ``n`` rows with the smallest MD5 of ``salt:seq:action``, ranked.

    The rank filter lets Spark keep only ``n`` rows per kind in each task before the shuffle
    (a partial window group limit), so no task gathers a whole kind.
    """
    key = F.md5(F.concat_ws(":", F.lit(salt), F.col("seq").cast("string"), F.col("action")))
    w = Window.partitionBy("action").orderBy(key.asc(), F.col("seq").asc())
    return (
        actions.withColumn("sample_rank", F.row_number().over(w))
        .where(F.col("sample_rank") <= n)
        .select("seq", "incident_id", "phase", "action", "selection_type", F.col("sample_rank").cast("int"))
    )
