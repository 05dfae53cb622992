"""Loading and binding the candidate list, from files and over JDBC."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from conftest import data_dir
from ticketflow import schemas
from ticketflow.sources.candidates import MalformedCandidates, load_candidates, load_or_empty


def _with_bad_id(spark):
    path = tempfile.mkdtemp(prefix="ticketflow-src-") + "/candidates"
    good = spark.read.parquet(data_dir("sf0.001") + "/candidates.parquet")
    # A made-up malformed id among good rows.
    bad = spark.createDataFrame([(10**9, "not-a-uuid", "StaleComment", True, None)], schemas.CANDIDATES)
    good.unionByName(bad).write.parquet(path)
    return path


def test_load_normalizes(spark):
    df = load_candidates(spark, data_dir("sf0.01") + "/candidates.parquet")
    raw = spark.read.parquet(data_dir("sf0.01") + "/candidates.parquet")
    assert df.count() == raw.count()
    assert df.where("incident_id <> lower(incident_id)").count() == 0
    assert df.where("incident_id is null").count() == raw.where("incident_id is null").count()
    assert sorted(r[0] for r in df.select("selection_type").distinct().collect() if r[0] is not None) == sorted(
        r[0] for r in raw.select("selection_type").distinct().collect() if r[0] is not None
    )


def test_malformed_id_fails(spark):
    with pytest.raises(MalformedCandidates):
        load_candidates(spark, _with_bad_id(spark))


def test_load_or_empty(spark):
    assert load_or_empty(spark, _with_bad_id(spark)).count() == 0
    assert load_or_empty(spark, "/nonexistent/candidates").count() == 0
    assert load_or_empty(spark, data_dir("sf0.001") + "/candidates.parquet").count() > 0
    assert load_or_empty(spark, _with_bad_id(spark)).columns == [f.name for f in schemas.CANDIDATES.fields]


def test_bind_with_other_names_and_no_position(spark):
    from ticketflow.sources.candidates import bind_candidates

    # Made-up source rows with their own column names and no position column.
    raw = spark.createDataFrame(
        [
            (" 0000000A-0000-4000-8000-000000000001 ", "StaleComment", "true"),
            (None, "", None),
            ("0000000a-0000-4000-8000-000000000001", "BusinessProcessClient", "false"),
        ],
        "IncidentId string, SelectionType string, CreatePhoneCall string",
    )
    cols = {"incident_id": "IncidentId", "selection_type": "SelectionType", "create_phone_call": "CreatePhoneCall"}
    rows = bind_candidates(raw, cols).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == [0, 1, 2]
    assert rows[0]["incident_id"] is None
    assert rows[1]["incident_id"] == rows[2]["incident_id"] == "0000000a-0000-4000-8000-000000000001"
    assert rows[1]["selection_type"] == "BusinessProcessClient" and rows[2]["create_phone_call"] is True


def test_a_wrong_type_in_any_column_gives_an_empty_list(spark):
    path = tempfile.mkdtemp(prefix="ticketflow-src-") + "/candidates"
    good = spark.read.parquet(data_dir("sf0.001") + "/candidates.parquet")
    good.withColumn("create_phone_call", good["selected_at"]).write.parquet(path)
    assert load_or_empty(spark, path).count() == 0
