"""Load and bind the candidate list.

Binding applies the declared schema, normalizes ticket ids (trimmed, lower-case) and rejects any
non-null id that is not a hyphenated UUID. ``load_or_empty`` is the lenient variant: any read or
binding failure yields an empty list, never a partial one.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ticketflow import schemas
from ticketflow.functions.ids import is_uuid_shaped, normalize_id
from ticketflow.operators.ordering import number_rows_stored
from ticketflow.workspace import job_folder

log = logging.getLogger(__name__)

MALFORMED_ID = "malformed candidate incident_id"


class MalformedCandidates(ValueError):
    """The candidate list holds an id that is not a UUID."""


def _checked_id(raw: Column) -> Column:
    trimmed = F.trim(raw)
    return F.when(raw.isNull() | is_uuid_shaped(trimmed), normalize_id(raw)).otherwise(
        F.raise_error(F.concat(F.lit(MALFORMED_ID + ": "), raw))
    )


def bind_candidates(raw: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Typed, normalized candidate columns; a malformed id raises when the rows are evaluated.

    ``columns`` maps the bound names (``seq``, ``incident_id``, ``selection_type``,
    ``create_phone_call``, ``selected_at``) to the source's column names where they differ. A
    source without a position column gets ``seq`` numbered in the order of its other columns, so the
    same rows always get the same numbers; they are stored for that, balanced over tasks even if one
    ticket fills most of the list. A missing ``selected_at`` is null.
    """
    names = {f.name: (columns or {}).get(f.name, f.name) for f in schemas.CANDIDATES.fields}
    types = {f.name: f.dataType for f in schemas.CANDIDATES.fields}
    if names["incident_id"] not in raw.columns:
        raise MalformedCandidates(f"the candidate list has no column {names['incident_id']}")

    def col(name: str):
        if names[name] in raw.columns:
            return F.col(names[name]).cast(types[name])
        return F.lit(None).cast(types[name])

    bound = raw.select(
        *([col("seq").alias("seq")] if names["seq"] in raw.columns else []),
        _checked_id(col("incident_id")).alias("incident_id"),
        col("selection_type").alias("selection_type"),
        col("create_phone_call").alias("create_phone_call"),
        col("selected_at").alias("selected_at"),
    )
    if names["seq"] not in raw.columns:
        order = ["incident_id", "selection_type", "create_phone_call", "selected_at"]
        bound = number_rows_stored(bound, order, job_folder(raw.sparkSession, "numbered_candidates"))
    return bound.select(*[f.name for f in schemas.CANDIDATES.fields])


def malformed_ids(raw: DataFrame, id_column: str = "incident_id") -> DataFrame:
    """Rows whose non-null id is not UUID-shaped after trimming (reads only the id column)."""
    ids = F.col(id_column).cast("string")
    return raw.select(ids.alias("incident_id")).where(ids.isNotNull() & ~is_uuid_shaped(F.trim(ids)))


def validate_candidates(raw: DataFrame, id_column: str = "incident_id") -> None:
    """Raise ``MalformedCandidates`` if any id is malformed; one cheap, column-pruned scan."""
    bad = malformed_ids(raw, id_column).limit(1).collect()
    if bad:
        raise MalformedCandidates(f"{MALFORMED_ID}: {bad[0]['incident_id']!r}")


def read_raw(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The raw list: a catalog table when ``fmt`` is ``table``, else files read with the declared schema."""
    if fmt == "table":
        return spark.table(source)
    return spark.read.format(fmt).schema(schemas.CANDIDATES).load(source)


def load_candidates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw candidate list and bind it.

    The id check runs eagerly, so a malformed id fails here with no output.
    """
    raw = read_raw(spark, path, fmt)
    validate_candidates(raw)
    return bind_candidates(raw)


def empty_candidates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.CANDIDATES)


def load_or_empty(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Like ``load_candidates``, but a read or binding failure gives zero rows and is logged.

    All columns are read eagerly inside the ``try`` (a lazy read would only fail later, outside
    it), so the result is either every row or none.
    """
    try:
        raw = read_raw(spark, path, fmt)
        validate_candidates(raw)
        bound = bind_candidates(raw)
        bound.write.format("noop").mode("overwrite").save()  # reads every column here, not after the return
        return bound
    except (AnalysisException, MalformedCandidates) as exc:
        log.warning("candidate list unusable, pass gets an empty list: %s", exc)
        return empty_candidates(spark)
    except Exception as exc:  # a read failure surfaces as a JVM error of any kind
        log.warning("candidate list could not be read, pass gets an empty list: %s", exc)
        return empty_candidates(spark)
