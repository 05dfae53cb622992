"""Texts, references and party lists of the records a pass writes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.schemas import REF


def blank_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def entity_ref(entity: str, id_col: Column) -> Column:
    """A typed reference ``(entity, id)``; null when the id is null."""
    return F.when(
        id_col.isNotNull(), F.struct(F.lit(entity).alias("entity"), id_col.alias("id"))
    ).otherwise(F.lit(None).cast(REF))


def party_list(ref: Column) -> Column:
    """One-element sender or recipient list, kept even when the reference is null."""
    return F.array(ref)


def effective_contact(responsible: Column, primary: Column) -> Column:
    """The responsible contact, else the primary one; may be null."""
    return F.coalesce(responsible, primary)


def tags(*parts: Column | str) -> Column:
    """Space-separated tags, each wrapped in asterisks; null parts render as empty."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(F.lit("*"))
        pieces.append(F.lit(part) if isinstance(part, str) else blank_if_null(part))
        pieces.append(F.lit("*"))
    return F.concat(*pieces)


def support_tag(nick: str | None) -> str:
    return f"Support:{nick or ''}"


def call_title(prefix: str, ticket_number: Column) -> Column:
    """Prefix plus ticket number; a null number leaves the prefix alone."""
    return F.concat(F.lit(prefix), blank_if_null(ticket_number))
