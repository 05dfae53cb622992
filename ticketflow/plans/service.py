"""The whole service start: load the list, triage it, and keep tickets and calls for the next start.

Layout under the root::

    {root}/after-{version}/{run_id}/...   the pass's outputs, its next tickets and its next calls
    {root}/versions                       one line per finished start, in order

A start works on the tickets and calls of the last line and adds its own line last. That one small file is the only switch:
until it is there, nothing has changed for later starts, and a start that stopped is simply done again. The folder
names the version that a start builds on, so an old attempt is never taken for one on newer tickets. Starts on one root
must not overlap.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.config import DEFAULT_AS_OF, TriageConfig
from ticketflow.functions.workdays import utc_date
from ticketflow.plans.daily import new_calls_as_phone_calls
from ticketflow.plans.store import write_pass
from ticketflow.plans.triage import TriagePass
from ticketflow.sources.tables import TriageInputs
from ticketflow.workspace import PACKED, exists

log = logging.getLogger(__name__)

VERSION = "version long, run_id string, folder string"


class TriageService:
    """Passes that follow one another on a lasting store of tickets and calls.

    ``first`` holds what a new store takes over, and the lookups of every start.
    """

    def __init__(self, spark: SparkSession, root: str, first: TriageInputs, cfg: TriageConfig | None = None):
        self.spark, self.root, self.first, self.cfg = spark, root.rstrip("/"), first, cfg

    def _versions(self) -> DataFrame:
        path = f"{self.root}/versions"
        if not exists(self.spark, path, "json"):
            return self.spark.createDataFrame([], VERSION)
        return self.spark.read.schema(VERSION).json(path)

    def latest(self) -> Row | None:
        return self._versions().orderBy(F.desc("version")).first()

    def tickets(self) -> DataFrame:
        last = self.latest()
        return self.spark.read.parquet(f"{last.folder}/incidents_next") if last else self.first.incidents

    def calls(self) -> DataFrame:
        last = self.latest()
        return self.spark.read.parquet(f"{last.folder}/phone_calls_next") if last else self.first.phone_calls

    def start(self, candidates: DataFrame, run_id: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
        """Triage ``candidates`` as run ``run_id``; the run's actions. A finished run is left as it is."""
        done = self._versions().where(F.col("run_id") == run_id).first()
        if done:
            log.info("run %s is finished; nothing to do", run_id)
            return self.spark.read.parquet(f"{done.folder}/actions")
        last = self.latest()
        version = last.version if last else 0
        calls = self.calls()
        step = f"{self.root}/after-{version}"
        folder = f"{step}/{run_id}"
        p = TriagePass(self.first.with_(candidates=candidates, incidents=self.tickets(), phone_calls=calls), self.cfg, as_of, run_id)
        write_pass(self.spark, p, step, count=False)
        booked = new_calls_as_phone_calls(self.spark.read.parquet(f"{folder}/new_calls"), as_of)
        calls.unionByName(booked).write.mode("overwrite").parquet(f"{folder}/phone_calls_next", compression=PACKED)
        self.spark.createDataFrame([(version + 1, run_id, folder)], VERSION).coalesce(1).write.mode("append").json(f"{self.root}/versions")
        return self.spark.read.parquet(f"{folder}/actions")


def noon(day: date) -> datetime:
    return datetime.combine(day, time(12), tzinfo=timezone.utc)


def catch_up(service: TriageService, candidates: DataFrame) -> DataFrame:
    """Work off one list per UTC date of ``selected_at``, in order; the actions of all days with ``run_day``.

    Rows without that time belong to the latest date's list, or to that of DEFAULT_AS_OF if there is no date at all. A day's
    outputs are stored before the next day starts, so a stopped run goes on with the first unfinished day.
    """
    day = utc_date(F.col("selected_at"))
    days = [r[0] for r in candidates.select(day.alias("day")).distinct().collect()]  # one row per day of the outage
    latest = max((d for d in days if d), default=DEFAULT_AS_OF.date())
    lists = candidates.withColumn("run_day", F.coalesce(day, F.lit(latest)))
    out = service.spark.createDataFrame([], "run_day date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ACTIONS))
    for d in sorted({d or latest for d in days}):
        actions = service.start(lists.where(F.col("run_day") == F.lit(d)).drop("run_day"), f"catch-up-{d.isoformat()}", noon(d))
        out = out.unionByName(actions.select(F.lit(d).alias("run_day"), "*"))
    return out
