"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Rows are hashed to the cells of a ring; each cell belongs to the next virtual node clockwise. A shard
takes its own rows until it is full, and the rest continue clockwise to shards with room. Capacities
differ by one row at most, so the counts do too, while most rows stay where the ring puts them.

The ring is decided on row counts per cell (``CELLS`` rows, whatever the input); the rows then only
look up their cell. Nothing larger than one cell is ever ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import stored

CELLS = 4096
VIRTUAL_NODES = 64


def ring_cells(spark, shards: int) -> DataFrame:
    """cell, owner: the shard of the next virtual node clockwise; the first node follows the last."""
    # A node's place depends on its own shard and replica only, so one more shard moves no other node.
    shard, replica = F.expr(f"cast(id div {VIRTUAL_NODES} as int)"), F.expr(f"cast(id % {VIRTUAL_NODES} as int)")
    nodes = (spark.range(shards * VIRTUAL_NODES)
             .select(F.pmod(F.xxhash64(F.lit("node"), shard, replica), F.lit(CELLS)).alias("cell"), shard.alias("node")))
    nodes = nodes.groupBy("cell").agg(F.min("node").alias("node"))
    cells = spark.range(CELLS).withColumnRenamed("id", "cell").join(nodes, "cell", "left")
    ahead = Window.orderBy("cell").rowsBetween(0, Window.unboundedFollowing)
    around = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return cells.select("cell", F.coalesce(F.first("node", ignorenulls=True).over(ahead),
                                           F.first("node", ignorenulls=True).over(around)).alias("owner"))


def place_cells(counts: DataFrame, shards: int) -> DataFrame:
    """Where each cell's rows go: the first ``own`` to slots of the owner from ``slot`` on, the others by ``routes``.

    counts: cell, rows. A route (from, to, shard, slot) sends the overflow rows numbered from ``from`` to
    below ``to``; ``over`` is the number of the cell's first overflow row.
    """
    cells = ring_cells(counts.sparkSession, shards).join(counts, "cell", "left").fillna(0, ["rows"])
    everything = Window.partitionBy()
    cells = (cells.withColumn("all", F.sum("rows").over(everything))
             .withColumn("room", F.expr(f"all div {shards} + if(owner < all % {shards}, 1, 0)")))
    by_owner = Window.partitionBy("owner").orderBy("cell")
    before = F.sum("rows").over(by_owner) - F.col("rows")
    cells = (cells.withColumn("slot", F.least(before, "room"))
             .withColumn("own", F.least(F.col("rows"), F.col("room") - F.col("slot")))
             .withColumn("over", F.sum(F.col("rows") - F.col("own")).over(Window.orderBy("cell")) - (F.col("rows") - F.col("own"))))
    cells = stored(cells)
    # The walk: overflow waits in a queue that passes every cell twice and fills whatever room it meets.
    full = cells.agg(F.sort_array(F.collect_list(F.struct("cell", "owner", (F.col("rows") - F.col("own")).alias("left")))).alias("ring"),
                     F.max("all").alias("all"))
    taken = (counts.sparkSession.range(shards).select(F.col("id").cast("int").alias("owner"))
             .join(cells.groupBy("owner").agg(F.sum("own").alias("own")), "owner", "left")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("owner", F.coalesce("own", F.lit(0)).alias("own")))), lambda s: s.own).alias("used")))
    walk = full.withColumn("used", taken.scalar()).select(F.expr(f"""
        aggregate(concat(ring, transform(ring, c -> named_struct('cell', c.cell, 'owner', c.owner, 'left', 0L))),
          named_struct('waiting', 0L, 'next', 0L, 'used', used,
                       'routes', cast(array() as array<struct<from: bigint, to: bigint, shard: int, slot: bigint>>)),
          (s, c) -> transform(array(least(s.waiting + c.left,
                                          all div {shards} + if(c.owner < all % {shards}, 1, 0) - s.used[c.owner])),
            n -> if(n = 0,
              named_struct('waiting', s.waiting + c.left, 'next', s.next, 'used', s.used, 'routes', s.routes),
              named_struct('waiting', s.waiting + c.left - n, 'next', s.next + n,
                'used', transform(s.used, (u, i) -> if(i = c.owner, u + n, u)),
                'routes', array_append(s.routes, named_struct('from', s.next, 'to', s.next + n, 'shard', c.owner, 'slot', s.used[c.owner])))))[0],
          s -> s.routes)""").alias("routes"))
    return cells.withColumn("routes", walk.scalar()).select(
        "cell", "owner", "slot", "own", "over",
        F.filter("routes", lambda r: (r["from"] < F.col("over") + F.col("rows") - F.col("own")) & (r["to"] > F.col("over"))).alias("routes"))


def shard_rows(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Law ``rows``: the shards' row counts differ by one at most. ``size`` is the text's UTF-8 length plus
    one and ``text_crc32`` its checksum; null text counts as empty. Slots number a shard's rows from 0
    without gaps. Rows with equal ids are ordered by size and checksum; rows equal in all of them are
    interchangeable. ``grown_shard`` is null, since the law depends on all rows. Other columns are
    ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                              F.xxhash64("doc_id").alias("at")).withColumn("cell", F.pmod("at", F.lit(CELLS))))
    placed = place_cells(rows.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")), shards)
    in_cell = Window.partitionBy("cell").orderBy("at", "doc_id", "size", "text_crc32")
    numbered = rows.withColumn("n", (F.row_number().over(in_cell) - 1).cast("long"))
    # At most CELLS rows, each with the few routes that meet it.
    found = numbered.join(F.broadcast(placed), "cell").withColumn("q", F.col("over") + F.col("n") - F.col("own"))
    route = F.get(F.filter("routes", lambda r: (r["from"] <= F.col("q")) & (F.col("q") < r["to"])), F.lit(0))
    stays = F.col("n") < F.col("own")
    return found.withColumn("route", route).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.when(stays, F.col("owner")).otherwise(F.col("route.shard")).cast("int").alias("shard"),
        F.when(stays, F.col("slot") + F.col("n")).otherwise(F.col("route.slot") + F.col("q") - F.col("route.from")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
