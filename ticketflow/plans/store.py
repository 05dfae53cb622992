"""Stored passes: per-run output folders, completion markers, restarts, resumes and increments.

Layout under a root folder::

    {root}/{run_id}/_work/decisions     per-ticket summary and decisions (written first, cuts the lineage)
    {root}/{run_id}/_work/acted_rows    phase 2-4 rows of open tickets
    {root}/{run_id}/{table}             one folder per output table
    {root}/{run_id}/_complete           completion marker, written last

Every table is written with ``overwrite``, so rewriting a run replaces what an interrupted attempt
left and never doubles a row. A run whose marker exists is complete and is left untouched. Output
ids (call ids) derive from the run id, so a retried run writes the same rows.
"""

from __future__ import annotations

import logging
import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.plans.triage import TriagePass
from ticketflow.workspace import PACKED, exists

log = logging.getLogger(__name__)

PASS_TABLES = [
    "actions", "closures", "comments", "emails", "notes", "warning_stamps", "new_calls", "incidents_next",
]
MARKER = "_complete"


def run_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{run_id}"


def is_complete(spark: SparkSession, run_dir: str) -> bool:
    return exists(spark, f"{run_dir}/{MARKER}", "json")


def write_marker(spark: SparkSession, run_dir: str, run_id: str, counts: dict[str, int]) -> None:
    row = [(run_id, datetime.now(timezone.utc).isoformat(), ",".join(f"{k}={v}" for k, v in counts.items()))]
    spark.createDataFrame(row, "run_id string, completed_at string, tables string").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{run_dir}/{MARKER}")


def _full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Hadoop writes it, whether or not it was given as a URI."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()


def _guard_inputs(spark: SparkSession, p: TriagePass, run_dir: str) -> None:
    """Never overwrite a table that the pass reads. Other tables may lie in the run's folder."""
    targets = tuple(f"{_full_path(spark, run_dir)}/{t}/" for t in [*PASS_TABLES, "_work"])
    for df in (p.inputs.incidents, p.inputs.candidates):
        if any(re.sub("^file:/+", "file:/", f).startswith(targets) for f in df.inputFiles()):
            raise ValueError(f"refusing to write {run_dir}: it holds an input of the pass")


def stored_decisions(spark: SparkSession, p: TriagePass, run_dir: str) -> TriagePass:
    """Write the decisions of ``p`` and return the pass reading them back."""
    path = f"{run_dir}/_work/decisions"
    p.decisions.write.mode("overwrite").parquet(path, compression=PACKED)
    return p.with_stored(spark.read.parquet(path), None)


def stored_pass(spark: SparkSession, p: TriagePass, run_dir: str) -> TriagePass:
    """Write the two intermediate tables of ``p`` and return the pass reading them back."""
    work = f"{run_dir}/_work"
    staged = stored_decisions(spark, p, run_dir)
    staged.acted_rows.write.mode("overwrite").parquet(f"{work}/acted_rows", compression=PACKED)
    return staged.with_stored(staged.decisions, spark.read.parquet(f"{work}/acted_rows"))


def read_counts(spark: SparkSession, run_dir: str, tables: list[str]) -> dict[str, int]:
    return {t: spark.read.parquet(f"{run_dir}/{t}").count() for t in tables}


def write_pass(
    spark: SparkSession, p: TriagePass, root: str, tables: list[str] | None = None, count: bool = True
) -> dict[str, int]:
    """Store the outputs of a pass under ``{root}/{run_id}``; returns the rows stored per table, read back.

    A complete run is left as it is. Otherwise every check that can fail runs before the first
    write, the intermediate tables are written, then each output table, then the marker (only when
    all tables were asked for; ``tables`` lets a caller store a subset, such as a partial attempt).
    """
    run_dir = run_folder(root, p.run_id)
    if is_complete(spark, run_dir):
        log.info("run %s is complete; nothing to do", p.run_id)
        return read_counts(spark, run_dir, PASS_TABLES) if count else {}
    _guard_inputs(spark, p, run_dir)
    p.check_before_write()
    s = stored_pass(spark, p, run_dir)
    outputs = s.outputs()
    wanted = tables or PASS_TABLES
    for name in wanted:
        outputs[name].write.mode("overwrite").parquet(f"{run_dir}/{name}", compression=PACKED)
    counts = read_counts(spark, run_dir, wanted) if count else {}
    if set(wanted) >= set(PASS_TABLES):
        write_marker(spark, run_dir, p.run_id, counts)
    return counts


def write_outputs_of(p: TriagePass, actions: DataFrame, root: str, part: str) -> None:
    """Store the output rows of some of the pass's actions as ``{root}/{table}/{part}``."""
    wanted = actions.select("seq", "phase")
    phases = {"closures": 1, "emails": 3, "warning_stamps": 3, "new_calls": 5}
    outputs = p.outputs()
    for name in ["closures", "comments", "emails", "notes", "warning_stamps", "new_calls"]:
        if name in phases:
            rows = outputs[name].join(wanted.where(F.col("phase") == phases[name]).select("seq"), "seq", "left_semi")
        else:
            rows = outputs[name].join(wanted, ["seq", "phase"], "left_semi")
        rows.write.mode("overwrite").parquet(f"{root}/{name}/{part}", compression=PACKED)


#: Where the outputs keep the text that tells what was done.
RECORD_TEXTS = {"closures": "comment", "comments": "comment", "emails": None, "notes": "note_text", "warning_stamps": None, "new_calls": "title"}


def stored_records(spark: SparkSession, root: str, part: str) -> DataFrame:
    """What ``write_outputs_of`` stored as ``part``, one row per record: table_name, seq, phase, incident_id, text."""
    phases = {"closures": 1, "emails": 3, "warning_stamps": 3, "new_calls": 5}
    found = spark.createDataFrame([], "table_name string, seq bigint, phase int, incident_id string, text string")
    for name, text in RECORD_TEXTS.items():
        rows = spark.read.parquet(f"{root}/{name}/{part}")
        phase = F.lit(phases[name]) if name in phases else F.col("phase").cast("int")
        found = found.union(rows.select(F.lit(name), "seq", phase, "incident_id", F.col(text) if text else F.lit(None).cast("string")))
    return found


def stored_table(spark: SparkSession, root: str, run_id: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{run_folder(root, run_id)}/{name}")


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table_name string, rows bigint")


# -- incremental passes ------------------------------------------------------------------------

POSITION = "_position"
PLANNED = "_planned"


def read_position(spark: SparkSession, root: str, name: str = POSITION) -> int | None:
    path = f"{root}/{name}"
    if not exists(spark, path, "json"):
        return None
    return spark.read.schema("next_after_seq bigint").json(path).agg(F.max("next_after_seq")).first()[0]


def write_position(spark: SparkSession, root: str, seq: int, name: str = POSITION) -> None:
    spark.createDataFrame([(seq,)], "next_after_seq bigint").coalesce(1).write.mode("overwrite").json(f"{root}/{name}")


def incremental_pass(
    spark: SparkSession, p: TriagePass, root: str, after_seq: int | None = None
) -> tuple[DataFrame, int | None]:
    """Triage only candidates with ``seq > after_seq`` (default: the stored position).

    The run takes the rows up to the greatest ``seq`` at its start. It notes that end first and moves the position
    there last, so after a stop the same rows are taken again, under the same run id, before any that arrived since.
    Without new rows nothing is stored and there are no actions.
    """
    stored = after_seq is None
    after = read_position(spark, root) if stored else after_seq
    planned = read_position(spark, root, PLANNED) if stored else None
    if planned is not None and (after is None or planned > after):
        end = planned
    else:
        end = p.inputs.candidates.agg(F.max("seq")).first()[0]
    if end is None or (after is not None and end <= after):
        return spark.createDataFrame([], schemas.ACTIONS), after
    if stored:
        write_position(spark, root, end, PLANNED)
    new = F.col("seq") <= F.lit(end) if after is None else F.col("seq").between(after + 1, end)
    run_id = f"{p.run_id}-rows-{'start' if after is None else after + 1}-{end}"
    step = TriagePass(p.inputs.with_(candidates=p.inputs.candidates.where(new)), p.cfg, p.as_of, run_id)
    write_pass(spark, step, root)
    write_position(spark, root, end)
    return stored_table(spark, root, run_id, "actions"), end


__all__ = ["PASS_TABLES", "write_pass", "stored_table", "counts_frame", "incremental_pass", "is_complete"]
