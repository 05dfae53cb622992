"""Mixing sources to target weights by capped water-filling.

Each source's share of the mix follows its weight until it reaches a maximum number of epochs; what a
clamped source can't use is shared among the others by weight. Documents are then repeated whole: all
of a source's documents ``epochs`` times, and those below a cut in a seeded random order once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import WHITE_SPACE, split_words, stored
from ticketflow.operators.skew import hot_keys, join_split_hot

SLICES = 4096


def source_key(source: Column) -> Column:
    """A text that is never null and sorts like the source."""
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit(""))


def draw(seed: int) -> Column:
    """The document's place in the seeded order, from 0 to below 2^52."""
    return F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND(F.lit((1 << 52) - 1))


def water_fill(sources: DataFrame, wanted: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a table of key, source_size and weight: ``wanted`` words shared by weight, none
    above ``max_epochs`` times its source's size. Only sums reach the driver."""
    cap = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        used, weight, now = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
                                        F.count(F.when(full, 1))).first()
        if now == clamped or not weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level) if weight else cap.cast("double"))
        level, clamped = max(0.0, wanted - used) / weight, now


def plan_mix(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to each source ``epochs``, the copies that every document gets, and ``cut``, below which a draw gets one more.

    rows: key, size, draw. The cut is found on sums over ``SLICES`` ranges of the draw, then among the
    documents of the one range in which it lies, so no source is ordered in one task. It leaves the
    source within half a document of its target.
    """
    sources = sources.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    sources = sources.withColumn("missing", F.col("target") - F.col("epochs") * F.col("source_size"))
    width = (1 << 52) // SLICES
    rows = rows.withColumn("slice", F.expr(f"draw div {width}"))
    upto = Window.partitionBy("key").orderBy("slice")
    ranges = rows.groupBy("key", "slice").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(upto) - F.col("words"))
    edge = (ranges.join(sources.select("key", "missing"), "key").where("missing > before and missing <= before + words")
            .select("key", "slice", "before", "missing"))
    one_by_one = Window.partitionBy("key").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = (rows.join(edge, ["key", "slice"]).withColumn("reached", F.col("before") + F.sum("size").over(one_by_one) - F.col("size") / 2)
            .groupBy("key").agg(F.max(F.when(F.col("reached") <= F.col("missing"), F.col("draw") + 1)).alias("last"), F.first("slice").alias("slice")))
    return (sources.join(near, "key", "left")
            .withColumn("cut", F.coalesce("last", F.col("slice") * width, F.lit(0)))
            .select("key", "source_size", "target", "epochs", "cut"))


def document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", source_key(F.col("source")).alias("key"),
                       F.size(split_words(F.col("text"), WHITE_SPACE)).cast("long").alias("size"), draw(seed).alias("draw"))


def cycle_weights(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """key, source_size, weight: the weights in turn for the sources in code-point order, null last."""
    sources = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def mix_plan(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The plan of a mix of ``share`` times all words of ``rows`` (see document_sizes), one row per source."""
    sources = stored(cycle_weights(rows, weights))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return stored(plan_mix(rows, water_fill(sources, share * total, max_epochs)))


def copies() -> Column:
    return F.col("epochs") + F.when(F.col("draw") < F.col("cut"), 1).otherwise(0)


def mix_sizes(docs: DataFrame, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies.

    Size counts white-space separated words, 0 for null text. Null sources are one source. Rows with
    equal ids share their draw. The same seed gives the same mix. An empty table gives no rows.
    """
    rows = stored(document_sizes(docs, seed))
    return (rows.join(mix_plan(rows), "key").withColumn("copies", copies())
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of the mix, each row as often as the mix takes it, with the columns of ``docs``.

    Each row's copies follow from its own id and its source's row of the plan, which goes to the rows of all
    large sources. Only texts of small sources are moved.
    """
    rows = stored(document_sizes(docs, seed))
    plan = mix_plan(rows).select(F.col("key").alias("__key"), F.col("epochs").alias("__epochs"), F.col("cut").alias("__cut"))
    hot = hot_keys(rows.select(F.col("key").alias("__key")), "__key", 0.001, 1000)
    again = join_split_hot(docs.withColumn("__key", source_key(F.col("source"))), plan, "__key", hot)
    count = F.col("__epochs") + F.when(draw(seed) < F.col("__cut"), 1).otherwise(0)
    return again.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), count.cast("int")))).select(*docs.columns)
