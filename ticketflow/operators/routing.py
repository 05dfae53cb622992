"""Route candidates to phases and apply the guards every phase shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.config import TriageConfig
from ticketflow.functions.ids import is_real_id, normalize_id


def label_phase(label: Column, cfg: TriageConfig) -> Column:
    """Phase of a selection label: null for a null or empty label, 1-3 for the reserved labels
    (exact, case-sensitive), 4 for anything else, blanks and case variants included."""
    return (
        F.when(label.isNull() | (label == F.lit("")), F.lit(None))
        .when(label == F.lit(cfg.close_label), F.lit(1))
        .when(label == F.lit(cfg.soft_close_label), F.lit(2))
        .when(label == F.lit(cfg.warn_label), F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )


def wants_call(phase: Column, flag: Column) -> Column:
    """Only phase-4 rows can ask for a call; a null flag means no."""
    return (phase == F.lit(4)) & F.coalesce(flag, F.lit(False))


def route_candidates(candidates: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Every candidate row with its phase and call wish, before any guard."""
    phase = label_phase(F.col("selection_type"), cfg)
    return candidates.select(
        "seq",
        phase.alias("phase"),
        F.coalesce(wants_call(phase, F.col("create_phone_call")), F.lit(False)).alias("wants_call"),
    )


def routed_rows(candidates: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Labelled rows with a real, normalized id: what the ticket lookups start from."""
    phase = label_phase(F.col("selection_type"), cfg)
    return (
        candidates.select(
            "seq",
            normalize_id(F.col("incident_id")).alias("incident_id"),
            "selection_type",
            phase.alias("phase"),
            F.coalesce(F.col("create_phone_call"), F.lit(False)).alias("create_phone_call"),
        )
        .where(F.col("phase").isNotNull() & is_real_id(F.col("incident_id")))
        .withColumn("wants_call", wants_call(F.col("phase"), F.col("create_phone_call")))
    )


def active_tickets(incidents: DataFrame, cfg: TriageConfig, *columns: str) -> DataFrame:
    """Tickets whose lifecycle state is exactly the active one (a null state is not)."""
    return incidents.where(F.col("state_code") == F.lit(cfg.active_state_code)).select("incident_id", *columns)


def eligible_candidates(candidates: DataFrame, incidents: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Candidate rows that pass the label, id and active-ticket guards, repeats kept."""
    from ticketflow.operators.skew import hot_keys, join_split_hot

    rows = routed_rows(candidates, cfg)
    hot = hot_keys(rows, "incident_id", cfg.hot_share, cfg.hot_min_rows)
    joined = join_split_hot(rows, active_tickets(incidents, cfg), "incident_id", hot)
    return joined.select("seq", "incident_id", "selection_type", "phase", "create_phone_call")
