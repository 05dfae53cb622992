"""Ways back: tickets restored from a backup, a pass undone, and a pass held back before it does harm."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.config import TriageConfig
from ticketflow.operators.ledger import LEDGER_KEY
from ticketflow.operators.lookups import code_column
from ticketflow.operators.skew import hot_keys, join_split_hot
from ticketflow.operators.snapshot import SNAPSHOT_COLUMNS, apply_decisions
from ticketflow.plans import daily, store
from ticketflow.plans.triage import TriagePass
from ticketflow.workspace import PACKED

ACTIONS = ["auto_close", "soft_close", "warn", "activate", "call"]


def replayed_tickets(backup: DataFrame, action_log: DataFrame, codes: DataFrame, backup_at: datetime, cfg: TriageConfig) -> DataFrame:
    """The ticket table after everything that passes did since the backup: one row per ticket of ``backup``.

    Actions apply in order of time, run, phase and position. Passes act on active tickets only, so a ticket whose last action isn't
    a close was open: its resolution is cleared. Tickets without actions stay as they are. Copies in the ledger change nothing.
    A ticket's actions are never gathered: its last actions by kind say everything but when its state began, which is the
    first setting after the last one of another state.
    """
    sets = F.when(F.col("action").isin("auto_close", "soft_close"), cfg.closed_state).when(F.col("action") == "activate", cfg.awaiting_state)
    comment = (F.when(F.col("action") == "auto_close", cfg.close_comment).when(F.col("action") == "soft_close", cfg.soft_close_comment)
               .when(F.col("action") == "activate", cfg.activate_comment))
    log = (action_log.where(F.col("logged_at") > F.lit(backup_at))
           .select("incident_id", "action", "logged_at", F.struct("logged_at", "run_id", "phase", "seq").alias("place"), sets.alias("sets"), comment.alias("comment")))
    last = lambda of, when: F.max_by(of, F.when(when, F.col("place")))
    closes, opens = F.col("sets") == cfg.closed_state, F.col("sets") == cfg.awaiting_state
    ends = log.groupBy("incident_id").agg(
        F.max_by("action", "place").alias("__last"), last("sets", F.col("sets").isNotNull()).alias("__state"),
        last("comment", F.col("sets").isNotNull()).alias("__comment"), F.max(F.when(F.col("sets").isNotNull(), F.col("logged_at"))).alias("__commented"),
        F.max(F.when(F.col("action") == "warn", F.col("logged_at"))).alias("__warned"),
        F.max(F.when(closes, F.col("place"))).alias("closed"), F.max(F.when(opens, F.col("place"))).alias("opened"))
    ends = ends.withColumn("__other", F.when(F.col("__state") == cfg.closed_state, F.col("opened")).otherwise(F.col("closed"))).drop("closed", "opened")
    settings = join_split_hot(log.where("sets is not null").select("incident_id", "place"), ends.select("incident_id", "__other"), "incident_id",
                              hot_keys(log, "incident_id", cfg.hot_share, cfg.hot_min_rows))
    since = (settings.where("__other is null or place > __other").groupBy("incident_id").agg(F.min("place.logged_at").alias("__since")))
    j = backup.join(ends, "incident_id", "left").join(since, "incident_id", "left")
    acted, closed = F.col("__last").isNotNull(), F.col("__last") == "auto_close"
    kept = F.col("__state").isNull() | (F.col("__other").isNull() & F.col("__state").eqNullSafe(F.col("state_internal")))

    def resolution(value, name):
        return F.when(closed, value).when(~acted, F.col(name))

    changed = {
        "state_code": F.when(closed, cfg.resolved_state_code).when(acted, cfg.active_state_code).otherwise(F.col("state_code")),
        "state_internal": F.coalesce("__state", "state_internal"),
        "state_since": F.when(kept, F.col("state_since")).otherwise(F.col("__since")),
        "last_comment_at": F.coalesce("__commented", "last_comment_at"),
        "warned_at": F.coalesce("__warned", "warned_at"),
        "last_comment": F.coalesce("__comment", "last_comment"),
        "status": resolution(F.lit(cfg.close_status), "status"),
        "close_reason": resolution(F.lit(cfg.close_reason), "close_reason"),
        "problem_side": resolution(F.lit(cfg.close_problem_side), "problem_side"),
        "functional_id": resolution(code_column(codes, *cfg.close_functional), "functional_id"),
        "subject_id": resolution(code_column(codes, *cfg.close_subject), "subject_id"),
    }
    return j.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in SNAPSHOT_COLUMNS])


def undo_pass(spark: SparkSession, wrong: TriagePass, holidays: DataFrame, next_as_of: datetime, root: str) -> DataFrame:
    """The ticket table as if ``wrong`` had never run, with all that the next daily pass did on its results.

    Both passes are stored under ``root``; finished ones are taken as they are. ``{root}/undone/{run id}`` then holds the
    restored ``incidents``, the ``calls_to_cancel`` that the wrong pass booked, and the ``sent_emails`` that can't be taken back.
    """
    inputs, cfg = wrong.inputs, wrong.cfg
    store.write_pass(spark, wrong, root, count=False)
    left = {name: store.stored_table(spark, root, wrong.run_id, name) for name in ("incidents_next", "new_calls", "emails")}
    calls = inputs.phone_calls.unionByName(daily.new_calls_as_phone_calls(left["new_calls"], wrong.as_of))
    after = daily.select_and_triage(spark, left["incidents_next"], holidays, calls, inputs.support_user, inputs.codes, next_as_of, root, cfg)
    restored = apply_decisions(inputs.incidents, after.decisions, cfg, next_as_of, after.ctx.functional_id, after.ctx.subject_id, inputs.by_id)
    path = f"{root}/undone/{wrong.run_id}"
    left["new_calls"].select("phone_call_id", "incident_id").write.mode("overwrite").parquet(f"{path}/calls_to_cancel", compression=PACKED)
    left["emails"].write.mode("overwrite").parquet(f"{path}/sent_emails", compression=PACKED)
    restored.write.mode("overwrite").parquet(f"{path}/incidents", compression=PACKED)
    return spark.read.parquet(f"{path}/incidents")


def action_volumes(actions: DataFrame, action_log: DataFrame, factor: float) -> DataFrame:
    """action, planned, usual, greatest, unusual: a pass's actions by kind beside those of the runs in the ledger.

    ``usual`` is the median per run, ``greatest`` the most in one run; runs without an action count as 0. A kind is ``unusual``
    if more than ``factor`` times the greatest number is planned. An empty ledger finds nothing unusual.
    """
    names = F.array(*map(F.lit, ACTIONS))
    runs = action_log.select(*LEDGER_KEY).distinct().groupBy("run_id").agg(*[F.count_if(F.col("action") == a).alias(a) for a in ACTIONS])
    each = runs.select(F.explode(F.arrays_zip(names.alias("action"), F.array(*ACTIONS).alias("n"))).alias("x")).select("x.action", "x.n")
    earlier = each.groupBy("action").agg(F.median("n").alias("usual"), F.max("n").alias("greatest"))
    planned = actions.groupBy("action").agg(F.count(F.lit(1)).alias("planned"))
    kinds = actions.sparkSession.range(1).select(F.explode(names).alias("action"))
    return (kinds.join(planned, "action", "left").join(earlier, "action", "left")
            .select("action", F.coalesce("planned", F.lit(0)).alias("planned"), "usual", "greatest")
            .withColumn("unusual", F.coalesce(F.col("planned") > factor * F.col("greatest"), F.lit(False))))


def guarded_pass(spark: SparkSession, p: TriagePass, action_log: DataFrame, root: str, factor: float) -> DataFrame:
    """``action_volumes`` of the pass, whose outputs are stored under ``root`` only if none of them is unusual."""
    planned = store.stored_pass(spark, p, f"{root}/planned/{p.run_id}")
    path = f"{root}/volumes/{p.run_id}"
    action_volumes(planned.actions, action_log, factor).write.mode("overwrite").parquet(path)
    volumes = spark.read.parquet(path)
    if not volumes.where("unusual").take(1):
        store.write_pass(spark, planned, root, count=False)
    return volumes
