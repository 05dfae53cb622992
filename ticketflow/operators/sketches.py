"""Approximate answers in one cheap pass: distinct counts, quantiles and heavy hitters.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), mergeable partial states;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), rank error 1 / accuracy;
* heavy hitters: a frequent-items sketch (``approx_top_k``); with ``tracked`` items its counts are
  off by a few times ``N / tracked`` at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.ids import is_real_id, normalize_id


def approx_distinct_per_label(candidates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct real ticket ids per label as given (null label is its own group)."""
    nid = normalize_id(F.col("incident_id"))
    return candidates.groupBy("selection_type").agg(
        F.approx_count_distinct(F.when(is_real_id(nid), nid), rsd).alias("tickets")
    )


def approx_quantiles(df: DataFrame, group: str, value: str, probs: list[float], names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles of ``value`` with rank error at most ``1 / accuracy``."""
    q = F.percentile_approx(value, probs, accuracy)
    return df.groupBy(group).agg(q.alias("__q")).select(
        group, *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def frequent_tickets(candidates: DataFrame, tracked: int = 10_000, report_share: float = 0.01) -> DataFrame:
    """Tickets whose estimated share of all candidate rows is at least ``report_share``: incident_id, share.

    Null and NIL ids are ignored but count among all rows. No more than ``1 / report_share`` tickets can qualify.
    """
    nid = normalize_id(F.col("incident_id"))
    top = F.call_function("approx_top_k", F.when(is_real_id(nid), nid), F.lit(int(1 / report_share) + 1), F.lit(tracked))
    found = candidates.agg(F.count(F.lit(1)).alias("rows"), top.alias("top"))
    return (found.select("rows", F.inline("top")).where("item is not null")
            .select(F.col("item").alias("incident_id"), (F.col("count") / F.col("rows")).alias("share"))
            .where(F.col("share") >= F.lit(report_share)))
