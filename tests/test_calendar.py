"""Working-day ages, dense numbering and the next-working-day forecast against plain Python."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from conftest import data_dir
from ticketflow import jobs
from ticketflow.config import DEFAULT_AS_OF
from ticketflow.functions.workdays import WorkCalendar
from ticketflow.operators.ordering import number_rows
from ticketflow.sources.tables import read_table


def _age(t, end, holidays):
    if t is None:
        return None
    d = t.astimezone(timezone.utc).date() if t.tzinfo else t.date()
    n, cur = 0, d + timedelta(days=1)
    while cur <= end:
        if cur.weekday() < 5 and cur not in holidays:
            n += 1
        cur += timedelta(days=1)
    return n


def test_a_holiday_list_of_any_length_counts(spark):
    # Made-up holidays: every second day of 60 years, each listed twice, with a null.
    days = [date(1964, 1, 1) + timedelta(days=2 * k) for k in range(11_000)]
    hol = spark.createDataFrame([(d,) for d in [*days, *days, None]], "day date")
    times = [datetime(1960 + 7 * k, 5, 3 + k, tzinfo=timezone.utc) for k in range(10)]
    df = spark.createDataFrame(list(enumerate(times)), "i int, t timestamp")
    got = {r["i"]: r["age"] for r in WorkCalendar(hol, DEFAULT_AS_OF).with_ages(df, {"age": "t"}).collect()}
    assert got == {i: _age(t, DEFAULT_AS_OF.date(), set(days)) for i, t in enumerate(times)}


def test_ages_match_day_by_day_count(spark):
    folder = data_dir("sf0.001")
    hol = {r[0] for r in read_table(spark, folder, "holidays").collect()}
    # Made-up timestamps: around weekends, holidays, after the reference time, and null.
    days = [datetime(2024, 1, 1, 23, 59, tzinfo=timezone.utc) + timedelta(days=k, hours=k % 5) for k in range(70)]
    days.append(None)
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, t timestamp")
    got = {r["i"]: r["age"] for r in WorkCalendar(read_table(spark, folder, "holidays"), DEFAULT_AS_OF).with_ages(df, {"age": "t"}).collect()}
    end = DEFAULT_AS_OF.date()
    for i, d in enumerate(days):
        assert got[i] == _age(d, end, hol), d


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/incidents.parquet").select("incident_id", "state_internal")
    numbered = number_rows(df, ["incident_id", "state_internal"], prefix_chars=2)
    rows = numbered.orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(len(rows)))
    keys = [(r["incident_id"], r["state_internal"] or "") for r in rows]
    assert keys == sorted(keys)


def test_upcoming_soft_closes(spark):
    folder = data_dir("sf0.01")
    got = {r[0]: r[2] for r in jobs.upcoming_soft_closes(spark, folder).collect()}
    hol = {r[0] for r in read_table(spark, folder, "holidays").collect()}
    nxt = DEFAULT_AS_OF.date() + timedelta(days=1)
    while nxt.weekday() >= 5 or nxt in hol:
        nxt += timedelta(days=1)
    inc = read_table(spark, folder, "incidents").where(
        "state_code = 'Active' and incident_id <> '00000000-0000-0000-0000-000000000000' "
        "and priority in (3, 4) and state_internal = 'AwaitClientCheck'"
    ).collect()
    expected = {
        r["incident_id"]
        for r in inc
        if r["state_since"] is not None
        and _age(r["state_since"], nxt, hol) > 5
        and not _age(r["state_since"], DEFAULT_AS_OF.date(), hol) > 5
    }
    assert set(got) == expected
    assert all(v == nxt for v in got.values())


def test_backfill_resumes(spark):
    import tempfile

    from ticketflow.plans import daily

    folder = data_dir("sf0.001")
    t = {n: read_table(spark, folder, n) for n in ["incidents", "holidays", "phone_calls", "support_user", "codes"]}
    args = (t["incidents"], t["holidays"], t["phone_calls"], t["support_user"], t["codes"])
    root = tempfile.mkdtemp(prefix="ticketflow-backfill-")
    full = daily.backfill(spark, *args, date(2024, 2, 29), date(2024, 3, 5), root)
    other = tempfile.mkdtemp(prefix="ticketflow-backfill-")
    daily.backfill(spark, *args, date(2024, 2, 29), date(2024, 3, 1), other)
    resumed = daily.backfill(spark, *args, date(2024, 2, 29), date(2024, 3, 5), other)
    assert sorted(full.collect()) == sorted(resumed.collect())
    assert {r[0] for r in full.select("run_day").distinct().collect()} == {
        date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 4), date(2024, 3, 5)
    }
    # Tickets closed on one day are not closed again later.
    closes = full.where(F.col("action") == "auto_close").groupBy("incident_id").count()
    assert closes.where("count > 1").count() == 0


def test_number_rows_stored_with_crowded_prefix(spark):
    import tempfile

    from ticketflow.operators.ordering import number_rows_stored

    # Made-up keys that all share one long prefix, plus nulls and ties on the first column.
    keys = [(f"ticket-000000-{i % 500:05d}", f"L{i % 3}") for i in range(3000)] + [(None, "L0"), (None, "L1")]
    df = spark.createDataFrame(keys, "k string, l string").distinct()
    out = number_rows_stored(df, ["k", "l"], tempfile.mkdtemp(prefix="ticketflow-rank-") + "/s", partitions=7)
    rows = out.orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(len(rows)))
    got = [(r["k"] or "", r["l"]) for r in rows]
    assert got == sorted(got)
