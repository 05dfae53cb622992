"""Chat formatting as a prefix tree.

Conversations that begin with the same turns share them: sorted by their turns, each conversation adds a
branch with only what its predecessor doesn't have, and the branches one after another are the tree in
depth-first order. A branch carries the position ids that its turns have in a conversation, and the
intervals of the layout that hold its ancestors, which are all that its tokens may attend to besides what
precedes them in the branch.

Lengths, positions and intervals count characters of the formatted text. Only digests of turns are sorted
and compared; texts stay with their conversation until its branch is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import stored
from ticketflow.operators.ordering import number_rows_stored
from ticketflow.operators.skew import hot_keys_from_counts, join_split_hot
from ticketflow.workspace import job_folder

#: ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts a bar is put behind every ``<|``, so no control
#: string can occur there; a line end in a role is written ``<|n|>``.
BEGIN, END = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"
BLOCKS = 4096


def escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def conversation_turns(rows: DataFrame) -> DataFrame:
    """conv_id and ``turns``: role, head and body (formatted), and a digest of the turn and all before it."""
    head = F.concat(F.lit(BEGIN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    turn = F.struct("turn", head.alias("head"), escaped(F.col("text")).alias("body"), F.coalesce(F.col("role") == LEARNED, F.lit(False)).alias("learned"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chain = """aggregate(turns, named_struct('last', '', 'keys', cast(array() as array<string>)),
        (s, t) -> transform(array(md5(concat(s.last, t.head, t.body))), k -> named_struct('last', k, 'keys', array_append(s.keys, k)))[0], s -> s.keys)"""
    return grouped.select("conv_id", "turns", F.expr(chain).alias("path"),
                          F.transform("turns", lambda t: (F.length(t.head) + F.length(t.body) + len(END)).cast("long")).alias("sizes"))


def placed_branches(conversations: DataFrame) -> DataFrame:
    """n, conv_id, path, sizes, ``shared`` (leading turns that the conversation before it has too) and ``start``
    (where its own ones begin in the layout), in depth-first order."""
    spark = conversations.sparkSession
    ordered = number_rows_stored(conversations.select("conv_id", "path", "sizes"), ["path", "conv_id"], job_folder(spark, "chat_order"), "n")
    before = ordered.select((F.col("n") + 1).alias("n"), F.col("path").alias("previous"))
    same = F.size(F.filter(F.zip_with("path", "previous", lambda a, b: F.coalesce(a == b, F.lit(False))), lambda x: x))
    rows = ordered.join(before, "n", "left").withColumn("shared", F.when(F.col("previous").isNull(), 0).otherwise(same))
    rows = stored(rows.withColumn("own", F.expr("aggregate(slice(sizes, shared + 1, size(sizes)), 0L, (a, b) -> a + b)")).drop("previous"))
    # Running sum: inside blocks of neighbours, then over the blocks.
    last = rows.agg(F.max("n")).first()[0] or 0
    rows = rows.withColumn("block", F.expr(f"n div {last // BLOCKS + 1}"))
    blocks = rows.groupBy("block").agg(F.sum("own").alias("sum")).withColumn("ahead", F.sum("sum").over(Window.orderBy("block")) - F.col("sum"))
    within = F.sum("own").over(Window.partitionBy("block").orderBy("n")) - F.col("own")
    return (rows.withColumn("within", within).join(F.broadcast(blocks.select("block", "ahead")), "block")
            .select("n", "conv_id", "path", "sizes", "shared", (F.col("ahead") + F.col("within")).alias("start")))


def conversation_parts(placed: DataFrame) -> DataFrame:
    """n and ``parts``: which turns of which branches a conversation consists of, from its first turn to its last.

    A part has branch (its start), first (the branch's turn), count, and the part's interval in the layout."""
    spots = placed.select("n", "shared", "start", F.posexplode(F.arrays_zip("path", "sizes")).alias("depth", "turn")).select(
        "n", "depth", "start", "shared", F.col("turn.path").alias("key"), F.col("turn.sizes").alias("size"))
    mine = Window.partitionBy("n").orderBy("depth")
    own = stored(spots.where("depth >= shared").withColumn("at", F.col("start") + F.sum("size").over(mine) - F.col("size"))
                 .select("n", "key", "depth", F.col("start").alias("branch"), (F.col("depth") - F.col("shared")).alias("place"), "at", "size"))
    met = spots.where("depth < shared").select("n", "key")
    # A common first turn is in very many conversations.
    hot = hot_keys_from_counts(met.groupBy("key").agg(F.count(F.lit(1)).alias("rows")), "key", "rows", 0.001, 1000)
    found = own.unionByName(join_split_hot(met, own.drop("n"), "key", hot).select(*own.columns))
    parts = found.groupBy("n", "branch").agg(F.min("depth").alias("depth"), F.min("place").cast("int").alias("first"), F.count(F.lit(1)).cast("int").alias("count"),
                                             F.min("at").alias("from"), F.max(F.col("at") + F.col("size")).alias("to"))
    return parts.groupBy("n").agg(F.sort_array(F.collect_list(F.struct("depth", "branch", "first", "count", "from", "to"))).alias("parts"))


def format_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree's branches and each conversation's way through it.

    Branches: start (in the layout), position (id of the first character), ``turns`` (text, and learned_from
    and learned_to, the part of it under the loss mask), and ``attends``, the intervals (from, to) of the
    ancestors. Conversations: conv_id and parts (see conversation_parts).

    A conversation's rows are ordered by turn, repeated turns by role and text; all stay. Null texts and
    roles count as empty, rows without conv_id are one conversation. Other columns are ignored; an empty
    table gives two empty ones.
    """
    conversations = stored(conversation_turns(rows))
    placed = stored(placed_branches(conversations))
    parts = stored(conversation_parts(placed))
    known = placed.join(parts, "n")
    formatted = F.transform("new", lambda t: F.struct(
        F.concat(t.head, t.body, F.lit(END)).alias("text"), F.when(t.learned, F.length(t.head)).alias("learned_from"),
        F.when(t.learned, F.length(t.head) + F.length(t.body)).alias("learned_to")))
    texts = conversations.select(F.col("conv_id").alias("__id"), "turns")
    branches = (known.where("shared < size(path)").join(texts, F.col("conv_id").eqNullSafe(F.col("__id")))
                .withColumn("new", F.expr("slice(turns, shared + 1, size(turns))"))
                .select("start", F.expr("aggregate(slice(sizes, 1, shared), 0L, (a, b) -> a + b)").alias("position"), formatted.alias("turns"),
                        F.expr("transform(filter(parts, p -> p.branch != start), p -> struct(p.from, p.to))").alias("attends")))
    return branches, known.select("conv_id", "parts")


def read_back(branches: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id and ``turns`` (role, text, learned: what the loss mask covers, raw: as formatted), from the layout alone."""
    parts = stored(conversations.select("conv_id", F.explode("parts").alias("p")).select("conv_id", "p.*"))
    hot = hot_keys_from_counts(parts.groupBy("branch").agg(F.count(F.lit(1)).alias("rows")), "branch", "rows", 0.001, 1000)
    texts = branches.select(F.col("start").alias("branch"), "turns")
    found = join_split_hot(parts, texts, "branch", hot).select("conv_id", "depth", F.expr("slice(turns, first + 1, count)").alias("turns"))
    whole = found.groupBy("conv_id").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("depth", "turns"))), lambda x: x.turns)).alias("turns"))
    inner = lambda t: F.substring(t.text, F.lit(len(BEGIN) + 1), F.length(t.text) - len(BEGIN) - len(END))
    return whole.select("conv_id", F.transform("turns", lambda t: F.struct(
        unescaped(F.replace(F.substring_index(inner(t), "\n", 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
        unescaped(F.substring(inner(t), F.instr(inner(t), "\n") + 1, F.length(t.text))).alias("text"),
        unescaped(F.substring(t.text, t.learned_from + 1, t.learned_to - t.learned_from)).alias("learned"), t.text.alias("raw"))).alias("turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """One row per conversation, all read back from the layout: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars."""
    joined = lambda field: F.array_join(F.transform("turns", field), "")
    read = read_back(*format_conversations(rows)).withColumn("learned", joined(lambda t: F.coalesce(t.learned, F.lit(""))))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(joined(lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length(joined(lambda t: t.raw)).cast("long").alias("formatted_chars"))
