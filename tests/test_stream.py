"""Streaming triage equals the rows taken one at a time, however arrivals are grouped."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from model import stream_actions
from ticketflow.sources.tables import read_inputs
from ticketflow.streaming.ledger_counts import LedgerCounts
from ticketflow.streaming.triage_stream import TriageStream
from ticketflow.operators.ledger import distinct_ledger


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _split_source(spark, df, parts: int) -> str:
    """Write ``df`` as ``parts`` files in seq order, so a stream can take them one by one."""
    folder = tempfile.mkdtemp(prefix="ticketflow-src-")
    bounds = df.select(F.min("seq"), F.max("seq")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for k in range(parts):
        part = df.where((F.col("seq") >= lo + k * step) & (F.col("seq") < lo + (k + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/part{k:03d}")
    return folder + "/part*"


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_matches_sequential_model(spark, parts):
    inputs = read_inputs(spark, data_dir("sf0.01"))
    expected = stream_actions(_rows(inputs.candidates), _rows(inputs.incidents), _rows(inputs.phone_calls))
    source = _split_source(spark, inputs.candidates, parts)
    stream = TriageStream(spark, inputs, tempfile.mkdtemp(prefix="ticketflow-stream-"))
    stream.run(source, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in stream.table("actions").select("seq", "incident_id", "phase", "action", "selection_type").collect())
    assert got == expected


@pytest.mark.parametrize("order", [(3, 2, 1, 0), (2, 0, 3, 1)])
def test_arrival_order_changes_nothing(spark, order):
    inputs = read_inputs(spark, data_dir("odd"))
    expected = stream_actions(_rows(inputs.candidates), _rows(inputs.incidents), _rows(inputs.phone_calls))
    source = _split_source(spark, inputs.candidates, 4)
    stream = TriageStream(spark, inputs, tempfile.mkdtemp(prefix="ticketflow-stream-"))
    for batch_id, part in enumerate(order):
        stream.process_batch(spark.read.parquet(source.replace("part*", f"part{part:03d}")), batch_id)
    assert sorted(tuple(r) for r in stream.table("actions").collect()) == expected
    done = {r[0]: r[1] for r in stream.table("actions").groupBy("phase").count().collect()}
    assert stream.table("closures").count() == done.get(1, 0) and stream.table("new_calls").count() == done.get(5, 0)
    assert stream.table("emails").count() == done.get(3, 0)


def test_stream_restart_neither_repeats_nor_loses(spark):
    inputs = read_inputs(spark, data_dir("sf0.001"))
    source = _split_source(spark, inputs.candidates, 3)
    root = tempfile.mkdtemp(prefix="ticketflow-stream-")
    first = TriageStream(spark, inputs, root)
    first.run(source, max_files_per_trigger=1).awaitTermination()
    before = sorted(first.table("actions").collect())
    # A restarted stream over the same source and checkpoint finds nothing new.
    TriageStream(spark, inputs, root).run(source, max_files_per_trigger=1).awaitTermination()
    after = sorted(TriageStream(spark, inputs, root).table("actions").collect())
    assert before == after
    # Replaying one batch by hand replaces its own folder instead of adding rows.
    again = TriageStream(spark, inputs, root)
    batch = spark.read.parquet(source.replace("part*", "part001"))
    again.process_batch(batch, 1)
    assert sorted(again.table("actions").collect()) == before


def test_ledger_stream_counts(spark):
    log = spark.read.parquet(data_dir("odd") + "/action_log.parquet")
    counts = LedgerCounts(spark, tempfile.mkdtemp(prefix="ticketflow-ledger-"))
    counts.run(data_dir("odd") + "/action_log.parquet*").awaitTermination()
    expected = (
        distinct_ledger(log).groupBy("run_id", "action")
        .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("incident_id").alias("tickets"))
    )
    assert sorted(counts.counts().collect()) == sorted(expected.collect())
