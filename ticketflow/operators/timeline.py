"""What comes before and after an event of the same ticket, however many events one ticket has.

A window over a ticket's events runs in one task, which a ticket with a large share of the ledger would fill. Here all
events are numbered in ticket and time order (``number_rows_stored`` balances that), windows stay inside blocks of
consecutive numbers, and a ticket that goes on in other blocks gets the missing value from one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.operators.ordering import number_rows_stored

BLOCK = 1 << 16
STATES = {"auto_close": "Closed", "soft_close": "Closed", "activate": "Awaiting"}


def nearest(rows: DataFrame, value: Column, name: str, later: bool, key: str = "incident_id") -> DataFrame:
    """Add ``name``: the nearest value that isn't null among the later (or earlier) rows of the same key, by ``n``."""
    order, others = (F.desc if later else F.asc), (Window.unboundedPreceding, -1)
    rows = rows.withColumn("__block", F.expr(f"n div {BLOCK}")).withColumn("__value", value)
    inside = Window.partitionBy(key, "__block").orderBy(order("n")).rowsBetween(*others)
    edge = (F.min_by if later else F.max_by)("__value", F.when(F.col("__value").isNotNull(), F.col("n")))
    blocks = rows.groupBy(key, "__block").agg(edge.alias("__edge"))
    beyond = Window.partitionBy(key).orderBy(order("__block")).rowsBetween(*others)
    outside = blocks.select(key, "__block", F.last("__edge", ignorenulls=True).over(beyond).alias("__outside")).where("__outside is not null")
    return (rows.withColumn("__inside", F.last("__value", ignorenulls=True).over(inside))
            .join(outside, [key, "__block"], "left").withColumn(name, F.coalesce("__inside", "__outside"))
            .drop("__block", "__value", "__inside", "__outside"))


def ticket_state_history(action_log: DataFrame, stage_path: str) -> DataFrame:
    """Periods of each ticket's internal state as passes set it: incident_id, state_internal, valid_from, valid_to, run_id.

    Closes and soft closes set ``Closed``, activations ``Awaiting``. Settings apply in order of ``logged_at``; of several at
    the same time the last by run, phase and position counts. A repeated state starts no new period, and the last period
    has no end. Copies change nothing; an empty ledger gives no rows.
    """
    state = F.element_at(F.create_map(*[F.lit(x) for pair in STATES.items() for x in pair]), F.col("action"))
    settings = (action_log.where(F.col("action").isin(list(STATES))).groupBy("incident_id", F.col("logged_at").alias("valid_from"))
                .agg(F.max(F.struct("run_id", "phase", "seq", state.alias("state"))).alias("last"))
                .select("incident_id", "valid_from", F.col("last.state").alias("state_internal"), "last.run_id"))
    rows = number_rows_stored(settings, ["incident_id", "valid_from"], stage_path, "n")
    starts = nearest(rows, F.col("state_internal"), "before", later=False).where("before is null or before != state_internal")
    return nearest(starts, F.col("valid_from"), "valid_to", later=True).select(
        "incident_id", "state_internal", "valid_from", "valid_to", "run_id")


def reopened_after_auto_close(action_log: DataFrame, stage_path: str) -> DataFrame:
    """Per run that closed tickets: run_id, closed, reopened, share, mean_days until they came back.

    A pass acts on active tickets only, so the next action of another run after a close shows that the ticket had been
    reopened. A ticket closed by several runs counts for each. Copies change nothing.
    """
    closes = (action_log.where("action = 'auto_close'").groupBy("run_id", "incident_id").agg(F.min("logged_at").alias("at")))
    moments = action_log.groupBy("incident_id", F.col("logged_at").alias("at")).agg(F.min("run_id").alias("a"), F.max("run_id").alias("b"))
    rows = number_rows_stored(moments, ["incident_id", "at"], stage_path, "n")
    # A stretch of moments of one run ends where another run acts. The event after a close is either another run's, or the
    # ticket came back where the stretch that it belongs to ends.
    rows = nearest(rows, F.struct("a", "b"), "before", later=False)
    change = F.when((F.col("a") != F.col("b")) | F.col("before").isNull() | (F.col("before") != F.struct("a", "b")), F.col("at"))
    rows = nearest(rows, change, "stretch_end", later=True)
    rows = nearest(rows, F.struct("at", "a", "b", "stretch_end"), "next", later=True)
    other = (F.col("next.a") != F.col("run_id")) | (F.col("next.b") != F.col("run_id"))
    back = F.when(other, F.col("next.at")).otherwise(F.col("next.stretch_end"))
    found = closes.join(rows.select("incident_id", "at", "next"), ["incident_id", "at"]).withColumn("back", back)
    days = (F.unix_micros("back") - F.unix_micros("at")) / F.lit(86_400_000_000)
    return found.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("closed"), F.count("back").alias("reopened"),
        (F.count("back") / F.count(F.lit(1))).alias("share"), F.avg(days).alias("mean_days"))
