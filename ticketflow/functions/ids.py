"""Ticket-id expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.config import NIL

UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def normalize_id(col: Column) -> Column:
    """Trimmed, lower-case id; null stays null."""
    return F.lower(F.trim(col))


def is_uuid_shaped(col: Column) -> Column:
    return col.rlike(UUID_PATTERN)


def is_real_id(col: Column) -> Column:
    """True for an id that is neither null nor NIL."""
    return col.isNotNull() & (col != F.lit(NIL))


def uuid_from_text(col: Column) -> Column:
    """A lower-case UUID laid out from the MD5 of ``col``: same input, same id."""
    h = F.md5(col)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
