"""Exact duplicates by content-defined chunk recipes.

Each text is cut where its own content says so, every chunk gets an identifier, and texts are equal
when their ordered identifier lists are. Only identifiers travel: a long document costs one number
for about every half thousand characters, and its text never leaves the task that read it. The texts' own
digests only confirm the groups found: if two texts with the same list ever differed, the job would stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import ascii_lower, stored
from ticketflow.operators.membership import without_keys
from ticketflow.operators.skew import hot_keys_from_counts, join_split_hot

#: A chunk ends at the first vowel, blank, early letter after 512 characters, or after 4096.
CHUNK = r"(?s).{512,4096}?(?<=[aeiou] [a-m])|.{4096}|.+"
HOT_SHARE = 0.001


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and ``parts``: identifier and check value of each chunk, in order."""
    text = ascii_lower(F.col("text"))
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                    F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
                                lambda c: F.struct(F.xxhash64(c).alias("id"),
                                                   F.xxhash64(F.length(c), F.lit("check"), c).alias("check")))
                    .alias("parts")))


def chunk_store(recipes: DataFrame) -> DataFrame:
    """The distinct chunks of all texts with the number of places that use each."""
    return (recipes.select(F.explode("parts").alias("p")).groupBy("p.id", "p.check")
            .agg(F.count(F.lit(1)).alias("uses")))


def shared_identifiers(chunks: DataFrame) -> DataFrame:
    """One row with the identifiers that different chunks share. 64-bit values make about n * n / 2^65
    of them among n chunks: a few hundred among a hundred billion."""
    return (chunks.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .agg(F.collect_list("id").alias("ids")))


def recipe_key(identifiers: Column) -> Column:
    """A digest that stands for an ordered list of identifiers."""
    return F.md5(F.array_join(F.transform(identifiers, lambda i: i.cast("string")), ","))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, n_chunks.

    Texts are equal when identical after lower-casing A-Z; null counts as empty, and all empty texts
    are one group. Of equal texts the largest doc_id stays (null ids rank last). A doc_id must name
    one row: rows repeating both the id and the text count as copies and share their verdict.
    Other columns are ignored; an empty table gives no rows.
    """
    recipes = stored(chunk_recipes(docs))
    ambiguous = shared_identifiers(chunk_store(recipes)).scalar()
    # An identifier that two chunks share is replaced by the check value, which tells them apart.
    named = stored(recipes.withColumn("ambiguous", ambiguous).select(
        "doc_id", "text_sha256", F.size("parts").alias("n_chunks"),
        recipe_key(F.transform("parts", lambda p: F.when(F.array_contains("ambiguous", p.id), p.check).otherwise(p.id))).alias("recipe")))
    groups = (named.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                                          F.min("text_sha256").alias("least"), F.max("text_sha256").alias("greatest")))
    differ = F.raise_error(F.lit("texts with the same list of chunks differ"))
    groups = stored(groups.select("recipe", "group_size", F.when(F.col("least") != F.col("greatest"), differ.cast("long"))
                                  .otherwise(F.col("keep_id")).alias("keep_id")))
    hot = hot_keys_from_counts(groups, "recipe", "group_size", HOT_SHARE, 1000)
    found = join_split_hot(named, groups, "recipe", hot)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256", "n_chunks")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents whose text no larger doc_id has too, with their own columns. Rows without an id stay."""
    dropped = stored(exact_duplicates(docs).where("not kept and doc_id is not null").select("doc_id"))
    return without_keys(docs, dropped, "doc_id")
