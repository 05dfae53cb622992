"""Apply a pass to the ticket table, and compare two snapshots field by field."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.config import TriageConfig
from ticketflow.operators.membership import split_by_keys

SNAPSHOT_COLUMNS = [f.name for f in schemas.INCIDENTS.fields]


def apply_decisions(
    incidents: DataFrame,
    decisions: DataFrame,
    cfg: TriageConfig,
    as_of: datetime,
    functional_id: Column,
    subject_id: Column,
    by_id: bool = False,
) -> DataFrame:
    """The next ticket snapshot: one row per ticket, untouched rows identical.

    A close resolves the ticket; soft closes and activations set the internal state and last
    comment, the latest in (phase, seq) order winning, so an activation beats a soft close; a
    warning stamps ``warned_at``. Any close or comment moves ``last_comment_at`` to ``as_of``, and
    ``state_since`` too when the internal state changes. ``decisions`` holds one row per ticket,
    so this is a one-to-one join; only its active tickets change, and the others aren't moved for it.
    Tickets stored ``by_id`` aren't moved by the join itself, which then takes them all.
    """
    d = decisions.select(
        "incident_id",
        F.col("closed").alias("__closed"),
        (F.col("active") & ~F.col("closed") & (F.col("has_soft_close") | F.col("has_activate"))).alias("__commented"),
        (F.col("active") & ~F.col("closed") & F.col("has_warn")).alias("__warned"),
        F.col("has_activate").alias("__activated"),
    ).where("__closed or __commented or __warned")
    changing, same = (incidents, None) if by_id else split_by_keys(incidents.select(*SNAPSHOT_COLUMNS), d, "incident_id")
    j = changing.join(d, "incident_id", "left")
    closed = F.coalesce(F.col("__closed"), F.lit(False))
    commented = F.coalesce(F.col("__commented"), F.lit(False))
    warned = F.coalesce(F.col("__warned"), F.lit(False))
    activated = F.coalesce(F.col("__activated"), F.lit(False))
    ts = F.lit(as_of)

    new_internal = (
        F.when(closed, F.lit(cfg.closed_state))
        .when(commented & activated, F.lit(cfg.awaiting_state))
        .when(commented, F.lit(cfg.closed_state))
        .otherwise(F.col("state_internal"))
    )
    new_comment = (
        F.when(closed, F.lit(cfg.close_comment))
        .when(commented & activated, F.lit(cfg.activate_comment))
        .when(commented, F.lit(cfg.soft_close_comment))
        .otherwise(F.col("last_comment"))
    )
    touched = closed | commented

    def on_close(value: Column, col: str) -> Column:
        return F.when(closed, value).otherwise(F.col(col)).alias(col)

    out = {
        "state_code": on_close(F.lit(cfg.resolved_state_code), "state_code"),
        "state_internal": new_internal.alias("state_internal"),
        "state_since": F.when(
            touched & ~new_internal.eqNullSafe(F.col("state_internal")), ts
        ).otherwise(F.col("state_since")).alias("state_since"),
        "last_comment_at": F.when(touched, ts).otherwise(F.col("last_comment_at")).alias("last_comment_at"),
        "warned_at": F.when(warned, ts).otherwise(F.col("warned_at")).alias("warned_at"),
        "last_comment": new_comment.alias("last_comment"),
        "status": on_close(F.lit(cfg.close_status), "status"),
        "close_reason": on_close(F.lit(cfg.close_reason), "close_reason"),
        "problem_side": on_close(F.lit(cfg.close_problem_side), "problem_side"),
        "functional_id": on_close(functional_id, "functional_id"),
        "subject_id": on_close(subject_id, "subject_id"),
    }
    changed = j.select(*[out.get(c, F.col(c)) for c in SNAPSHOT_COLUMNS])
    return changed if same is None else same.union(changed)


def _as_text(col: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def field_changes(before: DataFrame, after: DataFrame, key: str = "incident_id") -> DataFrame:
    """One row per key and column whose value differs (null vs value differs, two nulls do not).

    A one-to-one join on the key, then a stack of the compared columns; values as strings,
    timestamps as ``yyyy-MM-dd HH:mm:ss`` in the session time zone.
    """
    types = dict(before.dtypes)
    cols = [c for c in before.columns if c != key and c in after.columns]
    b = before.select(key, *[F.col(c).alias(f"o__{c}") for c in cols])
    a = after.select(key, *[F.col(c).alias(f"n__{c}") for c in cols])
    j = b.join(a, key)
    entries = F.array(
        *[
            F.when(
                ~F.col(f"o__{c}").eqNullSafe(F.col(f"n__{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    _as_text(F.col(f"o__{c}"), types[c]).alias("old_value"),
                    _as_text(F.col(f"n__{c}"), types[c]).alias("new_value"),
                ),
            )
            for c in cols
        ]
    )
    return (
        j.select(key, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("c"))
        .select(key, "c.column_name", "c.old_value", "c.new_value")
    )


def changed_column_counts(before: DataFrame, after: DataFrame, key: str = "incident_id") -> DataFrame:
    """Per changed key, the number of columns whose value differs."""
    cols = [c for c in before.columns if c != key and c in after.columns]
    b = before.select(key, *[F.col(c).alias(f"o__{c}") for c in cols])
    a = after.select(key, *[F.col(c).alias(f"n__{c}") for c in cols])
    diff = sum(
        (F.when(~F.col(f"o__{c}").eqNullSafe(F.col(f"n__{c}")), 1).otherwise(0) for c in cols), F.lit(0)
    )
    return (
        b.join(a, key)
        .select(key, diff.cast("int").alias("changed_columns"))
        .where(F.col("changed_columns") > 0)
    )
