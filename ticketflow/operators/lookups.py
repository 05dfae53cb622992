"""Small lookups of a pass: the acting support account, coded ids and existing phone calls.

The support account (0 or 1 row) and the code ids are fetched once per pass with a row limit, so
at most two rows ever reach the driver, and enter the plan as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.ids import is_real_id, normalize_id


@dataclass(frozen=True)
class SupportUser:
    user_id: str
    full_name: str | None
    nick_name: str | None


def support_user_of(support_user: DataFrame) -> SupportUser | None:
    """The acting support account, or None; more than one account is an error."""
    rows = support_user.select("user_id", "full_name", "nick_name").limit(2).collect()
    if len(rows) > 1:
        raise ValueError("support_user must hold at most one row")
    if not rows:
        return None
    r = rows[0]
    return SupportUser(r["user_id"], r["full_name"], r["nick_name"])


def code_id(codes: DataFrame, kind: str, name: str) -> str | None:
    """Id of the ``(kind, name)`` code, or None when absent; two different ids are an error."""
    rows = (
        codes.where((F.col("kind") == F.lit(kind)) & (F.col("name") == F.lit(name)))
        .select("id").distinct().limit(2).collect()
    )
    if len(rows) > 1:
        raise ValueError(f"code {kind}/{name} has more than one id")
    return rows[0]["id"] if rows else None


def code_column(codes: DataFrame, kind: str, name: str) -> Column:
    """The code id as a literal; a missing code fails the job as soon as a row needs it."""
    value = code_id(codes, kind, name)
    if value is None:
        return F.raise_error(F.lit(f"missing code {kind}/{name}")).cast("string")
    return F.lit(value)


def existing_calls(phone_calls: DataFrame) -> DataFrame:
    """Per ticket (normalized id), the number of distinct calls with a real call id."""
    return (
        phone_calls.where(is_real_id(F.col("phone_call_id")) & F.col("incident_id").isNotNull())
        .select(normalize_id(F.col("incident_id")).alias("incident_id"), "phone_call_id")
        .groupBy("incident_id")
        .agg(F.count_distinct("phone_call_id").alias("existing_calls"))
    )
