"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A text's fingerprint has the bits that more than half of its shingle hashes have. Fingerprints that differ in
few bits are found without comparing all of them: every bit position carries one of the 15 non-zero vectors of
four bits, and a table for each such vector ``v`` keys the fingerprints by the positions whose vectors have odd
overlap with ``v``. Up to three differing positions leave some ``v`` that overlaps evenly with all of theirs, so
the two fingerprints have the same key in that table: no pair within ``RADIUS`` is missed.

A bucket of more than ``LARGE`` fingerprints, as around a text with masses of near copies, is divided by covering the
bits that its key leaves free in the same way. What is then left free allows ``LARGE`` fingerprints at most, so
a bucket always fits one task. Only links that connect a bucket's fingerprints come out, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ticketflow.llm.common import stored
from ticketflow.llm.similarity_join import components
from ticketflow.operators.skew import hot_keys_from_counts, join_split_hot

WIDTH = 3  # words in a shingle
RADIUS = 3  # differing bits of linked fingerprints; the four-bit vectors cover three, not more
SEED = 42
PIECE = 1 << 16  # shingles hashed at a time
LARGE = 1 << 16  # fingerprints that one bucket may hold


def covering(positions: list[int]) -> list[int]:
    """15 masks over the bit positions; any three positions are outside at least one of them."""
    return [sum(1 << p for k, p in enumerate(positions) if ((k % 15 + 1) & v).bit_count() % 2) for v in range(1, 16)]


MASKS = covering(list(range(64)))
FINER = [[m | f for f in covering([p for p in range(64) if not m >> p & 1])] for m in MASKS]


def fingerprint(text: str | None) -> int:
    """The text's 64 bits, as a signed number; 0 without words."""
    # bytes.lower() changes A-Z only, and bytes.split() separates at blanks and tab to carriage return.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(WIDTH, len(words))
    first, last = [0, *ends[:len(words) - width].tolist()], (ends[width - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(first), PIECE):
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(first[k:k + PIECE], last[k:k + PIECE])]
        ones += np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first)).view(np.int64)[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def buckets(prints: DataFrame) -> DataFrame:
    """print, mask, bucket: every fingerprint in the bucket of each mask."""
    keys = F.array(*[F.xxhash64(F.lit(str(m)), F.col("print").bitwiseAND(signed(m))) for m in MASKS])
    return prints.select("print", F.posexplode(keys).alias("mask", "bucket"))


def divided(placed: DataFrame) -> DataFrame:
    """print, bucket: the fingerprints of large buckets in smaller ones."""
    finer = F.array(*[F.array(*[signed(m) for m in masks]) for masks in FINER])
    rows = placed.select("print", "bucket", F.explode(F.get(finer, "mask")).alias("finer"))
    return rows.select("print", F.xxhash64("bucket", "finer", F.col("print").bitwiseAND(F.col("finer"))).alias("bucket"))


def bucket_sizes(placed: DataFrame) -> DataFrame:
    """bucket, n, a, b: buckets with several fingerprints, with the smallest and largest of them."""
    return (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
            .where("n > 1"))


def members(placed: DataFrame, sizes: DataFrame) -> DataFrame:
    """The rows of the given buckets."""
    hot = hot_keys_from_counts(sizes, "bucket", "n", 0.001, 1000)
    return join_split_hot(placed, sizes.select("bucket"), "bucket", hot)


def connected(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links from the first fingerprint of each component to its others. What has been reached isn't compared again."""
    while len(prints):
        seed, prints = prints[0], prints[1:]
        queue = [seed]
        for x in queue:
            near = np.bitwise_count((prints ^ x).view(np.uint64)) <= RADIUS  # of signed numbers it would count the absolute value's
            if near.any():
                queue += list(prints[near])
                prints = prints[~near]
        yield from ((int(seed), int(x)) for x in queue[1:])


def bucket_links(bucket: pd.DataFrame) -> pd.DataFrame:
    """a, b: the links inside one bucket."""
    return pd.DataFrame(list(connected(bucket["print"].to_numpy())), columns=["a", "b"], dtype="int64")


def searched(placed: DataFrame) -> DataFrame:
    """a, b: links that connect the fingerprints of each bucket. Buckets are grouped, not only repartitioned: Spark may
    leave out a repartition after a join by the same key, and then spread the keys when it turns that join into a broadcast."""
    return placed.groupBy("bucket").applyInPandas(bucket_links, "a bigint, b bigint")


def print_links(prints: DataFrame) -> DataFrame:
    """a, b: links that connect all distinct fingerprints within RADIUS of each other."""
    placed = buckets(prints)
    sizes = stored(bucket_sizes(placed))
    # Most buckets with company hold two, which need no second look.
    pairs = sizes.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)).select("a", "b")
    found = pairs.union(searched(members(placed, sizes.where(f"n between 3 and {LARGE}")).select("print", "bucket")))
    large = sizes.where(f"n > {LARGE}")
    if large.take(1):
        found = found.union(searched(divided(members(placed, large))))
    return found.distinct()


def similar_prints(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id that links reach).

    Texts are lower-cased in A-Z and split at white space; shingles are runs of three words, each as often as it
    occurs, and a shorter text is one shingle. Null, empty and blank texts have the fingerprint zero and are linked
    like any other. Repeated ids keep their rows. Rows without an id take the component of their links, null if
    nothing there has an id. Other columns are ignored; an empty table gives no rows.
    """
    rows = stored(docs.select("doc_id", fingerprints("text").alias("print")))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    roots = components(stored(print_links(prints.select("print"))))
    rooted = prints.join(roots.withColumnRenamed("id", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    rooted = stored(rooted)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("prints"))
    named = join_split_hot(rooted, smallest.select("root", "component_id"), "root",
                           hot_keys_from_counts(smallest, "root", "prints", 0.001, 1000))
    named = stored(named.select("print", "copies", "component_id"))
    hot = hot_keys_from_counts(named, "print", "copies", 0.001, 1000)
    return (join_split_hot(rows, named.drop("copies"), "print", hot)
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
