"""Reports on the candidate list: skipped rows, data problems, repeats and the most listed tickets.

Per-row reports join each row to one per-ticket lookup table; that join splits hot tickets off
into a broadcast join (see ``skew``). Per-ticket reports aggregate first, with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.config import NIL, TriageConfig
from ticketflow.functions.ids import is_real_id, normalize_id
from ticketflow.operators.routing import label_phase
from ticketflow.operators.skew import hot_keys, join_split_hot

WHITESPACE_ONLY = r"(?U)^\s+$"
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def skip_reasons(candidates: DataFrame, incidents: DataFrame, decisions: DataFrame, cfg: TriageConfig) -> DataFrame:
    """For every candidate row with no action, the first guard it failed.

    ``decisions`` are the pass's per-ticket decisions (only ``incident_id`` and ``close_seq`` are
    read): a row of a ticket closed by another row fails as ``closed_in_pass``.
    """
    rows = candidates.select(
        "seq",
        normalize_id(F.col("incident_id")).alias("incident_id"),
        label_phase(F.col("selection_type"), cfg).alias("phase"),
    )
    lookup = incidents.select("incident_id", "state_code", F.lit(True).alias("known")).join(
        decisions.select("incident_id", F.when(F.col("closed"), F.col("close_seq")).alias("close_seq")),
        "incident_id", "left",
    )
    hot = hot_keys(rows, "incident_id", cfg.hot_share, cfg.hot_min_rows)
    j = join_split_hot(rows, lookup, "incident_id", hot, "left")
    reason = (
        F.when(F.col("phase").isNull(), "no_label")
        .when(~is_real_id(F.col("incident_id")), "no_id")
        .when(F.col("known").isNull(), "unknown_ticket")
        .when(~F.coalesce(F.col("state_code") == F.lit(cfg.active_state_code), F.lit(False)), "not_active")
        .when(F.col("close_seq").isNotNull() & (F.col("close_seq") != F.col("seq")), "closed_in_pass")
    )
    return j.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def quality_report(candidates: DataFrame, incidents: DataFrame, cfg: TriageConfig, seq_block: int = 1_000_000) -> DataFrame:
    """Rows having each of ten data problems (a row may have several); all ten issues listed."""
    raw_id = F.col("incident_id")
    nid = normalize_id(raw_id)
    label = F.col("selection_type")
    folded = F.lower(F.regexp_replace(label, EDGE_WHITESPACE, ""))
    reserved = [x for x in cfg.reserved_labels]
    flags = {
        "null_id": raw_id.isNull(),
        "nil_id": nid == F.lit(NIL),
        "upper_case_id": raw_id != F.lower(raw_id),
        "null_label": label.isNull(),
        "empty_label": label == F.lit(""),
        "blank_label": label.rlike(WHITESPACE_ONLY),
        "label_variant": ~label.isin(reserved) & folded.isin([r.lower() for r in reserved]),
        "null_flag": F.col("create_phone_call").isNull(),
    }
    late = late_candidate_rows(candidates, seq_block).select(F.count(F.lit(1)).alias("late_row"))
    row_counts = candidates.select(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()]
    )
    # Unknown tickets: count rows per id first, then a one-to-one join with the ticket table.
    per_id = (
        candidates.select(nid.alias("incident_id"))
        .where(is_real_id(F.col("incident_id")))
        .groupBy("incident_id").agg(F.count(F.lit(1)).alias("n"))
    )
    unknown = per_id.join(incidents.select("incident_id"), "incident_id", "left_anti").select(
        F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_ticket")
    )
    wide = row_counts.crossJoin(unknown).crossJoin(late)
    order = ["null_id", "nil_id", "upper_case_id", "unknown_ticket", "null_label", "empty_label",
             "blank_label", "label_variant", "null_flag", "late_row"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).cast("long").alias("rows")) for n in order]))
    return wide.select(stacked.alias("x")).select("x.issue", "x.rows")


def late_candidate_rows(candidates: DataFrame, seq_block: int = 1_000_000) -> DataFrame:
    """Rows selected more than an hour before the latest ``selected_at`` among earlier rows.

    The running maximum in ``seq`` order is computed in blocks of ``seq_block`` positions: a window
    inside each block, plus the maximum of all earlier blocks from a table with one row per block.
    No task ever holds more than one block.
    """
    base = candidates.select("seq", "selected_at", F.floor(F.col("seq") / F.lit(seq_block)).alias("block"))
    in_block = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    blocks = base.groupBy("block").agg(F.max("selected_at").alias("block_max"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("block", F.max("block_max").over(earlier).alias("before_block"))
    running = base.withColumn("in_block", F.max("selected_at").over(in_block)).join(prefix, "block")
    prior = F.greatest(F.col("in_block"), F.col("before_block"))
    gap = F.unix_micros(prior) - F.unix_micros(F.col("selected_at"))
    return running.where(gap > F.lit(3_600_000_000)).select("seq", "selected_at", prior.alias("prior_max"))


def listed_tickets(candidates: DataFrame) -> DataFrame:
    """Rows and distinct labels per normalized real id."""
    return (
        candidates.select(normalize_id(F.col("incident_id")).alias("incident_id"), "selection_type")
        .where(is_real_id(F.col("incident_id")))
        .groupBy("incident_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("selection_type").alias("labels"))
    )


def duplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Tickets listed two or more times, with rows and distinct labels."""
    return listed_tickets(candidates).where(F.col("rows") >= 2)


def top_listed(candidates: DataFrame, incidents: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tickets with most rows (ties by id), their share of all rows and their state."""
    total = candidates.select(F.count(F.lit(1))).scalar()
    top = (
        candidates.select(normalize_id(F.col("incident_id")).alias("incident_id"))
        .where(is_real_id(F.col("incident_id")))
        .groupBy("incident_id").agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("incident_id").asc())
        .limit(n)
    )
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("incident_id").asc())).alias("rank"),
        "incident_id", "rows", (F.col("rows") / total).alias("share"),
    )
    # At most n tickets: fetch their states with a broadcast semi join, not a shuffle of incidents.
    states = incidents.select("incident_id", "state_code").join(
        F.broadcast(ranked.select("incident_id")), "incident_id", "left_semi"
    )
    return ranked.join(states, "incident_id", "left").select(
        F.col("rank").cast("int"), "incident_id", "rows", "share", "state_code"
    )
