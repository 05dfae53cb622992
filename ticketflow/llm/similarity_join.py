"""Documents linked by the Jaccard similarity of their shingles, runs of a few words, and the groups they form.

The join is exact and never lists all pairs of a group of near copies:

1. Equal sets become one node. In a common order of shingles, two similar sets share at least
   ``SHARED`` of their first ones, so only those are indexed.
2. Nodes that meet in short index lists are paired directly. A long list sends all its nodes to the
   group of its smallest one, one row each. Every node first goes only to the group that it shares most
   with; other groups follow where they hold nodes that aren't yet connected. Packed texts move, not their
   sets, which are larger.
3. Each group is searched in one task with an index whose lists are ordered by set size: parts that
   can't hold similar sets are skipped by position. A set's overlaps are derived from those of a highly
   similar set by the few shingles in which they differ. Only one link per newly reached node comes out.
   Groups above ``BLOCK`` shingles are split into blocks, and every two blocks meet in a task of their own.
4. Links of all groups are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import stored
from ticketflow.operators.membership import without_keys
from ticketflow.operators.skew import hot_keys_from_counts, join_split_hot

WIDTH = 4  # words in a shingle, unless the caller says otherwise
SIMILAR = 85  # per cent, likewise
SHARED = 3
SHORT_LIST = 3
BLOCK = 1_000_000
#: Shingles found in MANY documents are put last in the order. That keeps passages which many documents share out of the
#: index; the result doesn't depend on it. Only the lowest COUNTED part of all shingles is counted: the index takes
#: the lowest of each set, so others hardly get there. MANY grows where more than USUAL shingles would be marked.
MANY, COUNTED, USUAL = 8, 0.2, 1 << 20
COMMON_BITS = 1 << 24
FILTER_BITS = 1 << 23
MIX = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
LETTER = np.random.default_rng(4).integers(0, 1 << 64, 256, dtype=np.uint64)  # a fixed number for each byte
BASE = 0xD1342543DE82EF95
PIECE = 1 << 16  # bytes hashed at a time
TEXTS = 256  # texts hashed together


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.array([1] + [b] * (n - 1), dtype=np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The place of the blank before each word of ``data``, which begins with one, and the words' hashes."""
    places, hashes, at = [], [], 0
    while at < len(data):
        to = data.find(b" ", at + PIECE)
        to = len(data) if to < 0 else to
        part = np.frombuffer(data[at:to] + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(BLANK[part]))
        before, last = edges[::2], edges[1::2]
        power, inverse = powers(1 << int(len(part) - 1).bit_length())
        total = np.cumsum(LETTER[part] * power[:len(part)])
        hashes.append((total[last] - total[before]) * inverse[before])
        places.append(before + at)
        at = to
    return np.concatenate(places), np.concatenate(hashes)


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width``-word shingles. bytes.lower() changes A-Z only; blanks and tab
    to carriage return separate words."""
    found = []
    for k in range(0, len(texts), TEXTS):
        raw = [b" " + (t or "").encode("utf-8", "surrogatepass").lower() for t in texts[k:k + TEXTS]]
        places, words = word_hashes(b"".join(raw))
        words ^= words >> np.uint64(32)
        words *= MIX[1]
        words ^= words >> np.uint64(29)
        ends = np.searchsorted(places, np.cumsum([len(r) for r in raw]))
        found += [shingles(words[a:b], width) for a, b in zip([0, *ends[:-1]], ends)]
    return found


def shingles(h: np.ndarray, width: int) -> np.ndarray:
    if not len(h):
        return np.empty(0, np.int64)
    width = min(width, len(h))
    n = len(h) - width + 1
    total = sum((h[k:k + n] * np.uint64(pow(BASE, k + 1, 1 << 64)) for k in range(width)), np.full(n, width, np.uint64))
    total ^= total >> np.uint64(29)
    return np.unique((total * MIX[0]).view(np.int64))


def leading(shingles: np.ndarray, common: np.ndarray, similar: int) -> np.ndarray:
    """The part of a set that a similar set must share SHARED shingles with. ``common`` has a bit for each hash of a common one."""
    n = len(shingles)
    if n * (100 - similar) < similar:  # so small a set is similar only to its equals
        return shingles[:0]
    at = shingles & (COMMON_BITS - 1)
    last = (common[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
    return np.concatenate([shingles[~last], shingles[last]])[:n + (-similar * n // 100) + SHARED]


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """A bit table, always of COMMON_BITS, of the shingles that many documents have. All documents count."""
    least = -(1 << 63) + int(COUNTED * (1 << 64))

    @F.pandas_udf("array<bigint>")
    def lowest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in (batch.iloc[i:i + TEXTS] for batch in batches for i in range(0, len(batch), TEXTS)):
            yield pd.Series([s[:np.searchsorted(s, least)] for s in shingle_sets(list(texts), width)], dtype=object)

    counts = docs.select(F.explode(lowest("text")).alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MANY)
    counts = stored(counts)
    steps = counts.groupBy(F.floor(F.log2("n")).alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()  # 64 rows at most
    many = next(2 ** k for k in range(3, 64) if sum(r.n for r in steps if r.step >= k) <= USUAL)
    at = F.col("s").bitwiseAND(F.lit(COMMON_BITS - 1))
    rows = (counts.where(F.col("n") >= many).select((F.shiftright(at, 3)).alias("byte"), F.expr(f"shiftleft(1, cast(s & 7 as int))").alias("bit"))
            .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(COMMON_BITS >> 3, np.uint8)
    table[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table


def set_outlines(docs: DataFrame, common: np.ndarray, width: int, similar: int) -> DataFrame:
    """doc_id, n (shingles), node (a hash of the whole set) and lead (its indexed part)."""

    @F.pandas_udf("n bigint, node bigint, lead array<bigint>")
    def outline(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in (batch.iloc[i:i + TEXTS] for batch in batches for i in range(0, len(batch), TEXTS)):
            sets = shingle_sets(list(texts), width)
            yield pd.DataFrame({"n": [len(s) for s in sets],
                                "node": np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64),
                                "lead": [leading(s, common, similar) for s in sets]})

    return docs.select("doc_id", outline("text").alias("o")).select("doc_id", "o.*")


def neighbourhoods(nodes: DataFrame) -> DataFrame:
    """grp, id, shared: groups such that any two similar sets are together in one of them. A group is named by
    its first node, which has no row there; ``shared`` counts the index lists that put a node into the group."""
    lists = nodes.select("id", F.explode("lead").alias("s")).groupBy("s")
    lists = lists.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.max("id").alias("last")).where("n > 1")
    met = nodes.select("id", F.explode("lead").alias("s")).join(lists, "s")
    # In a list of up to three, the pairs are: first and other, other and last, first and last.
    short = F.col("n") <= SHORT_LIST
    pair = lambda grp, other: F.struct(F.col(grp).alias("grp"), F.col(other).alias("id"), short.alias("short"))
    pairs = F.array(F.when(F.col("id") != F.col("first"), pair("first", "id")),
                    F.when(short & ~F.col("id").isin(F.col("first"), F.col("last")), pair("id", "last")))
    # Short lists count only where they alone show enough shingles in common.
    near = F.count_if("short")
    return (met.select(F.inline(F.array_compact(pairs))).groupBy("grp", "id")
            .agg((F.count_if(~F.col("short")) + F.when(near >= SHARED, near).otherwise(0)).alias("shared")).where("shared > 0"))


def with_first(members: DataFrame) -> DataFrame:
    """grp, id: the groups with the nodes that they are named by."""
    return members.select("grp", "id").union(members.select("grp", "grp").distinct())


def closest(members: DataFrame) -> DataFrame:
    """grp, id: each node only in the group that it shares most with."""
    return members.groupBy("id").agg(F.max_by("grp", F.struct("shared", -F.col("grp"))).alias("grp")).select("grp", "id")


def unfinished(members: DataFrame, done: DataFrame, roots: DataFrame, nodes: DataFrame, similar: int) -> DataFrame:
    """grp, id: what is left to search. A node stays in a group only if sets of about its size are there too that
    belong to another component, and not all of those have been searched together."""
    band = F.floor(F.log("n") / math.log(100 / similar))  # similar sets are one band apart at most
    rows = (with_first(members).join(done.withColumn("searched", F.lit(1)), ["grp", "id"], "left")
            .join(nodes.select("id", band.alias("band")), "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))
    rows = stored(rows)
    bands = rows.groupBy("grp", "band").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("searched").alias("done"), F.count(F.lit(1)).alias("all"))
    near = (bands.withColumn("band", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1))).groupBy("grp", "band")
            .agg(F.min("a").alias("a"), F.max("b").alias("b"), F.sum("done").alias("done"), F.sum("all").alias("all")))
    return rows.join(near.where("a != b and done < all").select("grp", "band"), ["grp", "band"], "left_semi").select("grp", "id")


def linked(ids: np.ndarray, sets: list[np.ndarray], similar: int) -> list[tuple[int, int]]:
    """For each component of similar sets, a link from its smallest id to every other."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes, count = np.array([len(s) for s in sets]), len(sets)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [np.sort(codes[e - n:e]) for e, n in zip(ends, sizes)]
    index = np.sort(codes * count + np.repeat(np.arange(count), sizes))  # by shingle, then by set size

    def tally(shingles: np.ndarray, lo: int, hi: int) -> np.ndarray:
        """How many of the shingles each set has, looking only at sets lo to hi."""
        first, last = np.searchsorted(index, shingles * count + lo), np.searchsorted(index, shingles * count + hi)
        lengths = last - first
        places = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(index[places] % count, minlength=count)

    fresh, out = np.ones(count, dtype=bool), []
    for seed in range(count):
        if not fresh[seed]:
            continue
        fresh[seed] = False
        queue, base, known, lo, hi = [seed], -1, None, 0, 0
        for x in queue:
            if not fresh.any():
                break
            a = np.searchsorted(sizes, -(-similar * sizes[x] // 100), side="left")
            b = np.searchsorted(sizes, 100 * sizes[x] // similar, side="right")
            overlap = None
            if base >= 0 and lo <= a and b <= hi:
                more, less = np.setdiff1d(own[x], own[base], True), np.setdiff1d(own[base], own[x], True)
                if len(more) + len(less) < sizes[x] / 2:
                    overlap = known + tally(more, lo, hi) - tally(less, lo, hi)
            if overlap is None:
                base = x
                lo = np.searchsorted(sizes, similar * similar * sizes[x] // 10_000, side="left")
                hi = np.searchsorted(sizes, 10_000 * sizes[x] // (similar * similar) + 1, side="right")
                overlap = known = tally(own[x], lo, hi)
            near = np.flatnonzero(fresh & (100 * overlap >= similar * (sizes + sizes[x] - overlap)))
            near = near[(near >= a) & (near < b)]
            fresh[near] = False
            queue.extend(near.tolist())
        smallest = min(int(ids[i]) for i in queue)
        out += [(smallest, int(ids[i])) for i in queue if ids[i] != smallest]
    return out


def links(docs: DataFrame, members: DataFrame, nodes: DataFrame, width: int, similar: int) -> DataFrame:
    """a, b: links that connect every component of similar sets; only texts of ``members`` are moved."""
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    rows = (members.select(bit.alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("k"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).collect())
    # One bit for each hash value of a member's id: 1 MB at most. A false hit only costs an unused text.
    bits = {r.k: np.unpackbits(np.frombuffer(bytes(r.bits), np.uint8), bitorder="little") for r in rows}
    wanted = np.zeros(FILTER_BITS + 40_000, dtype=bool)
    for k, part in bits.items():
        at = 0 if k == 0 else (k - 1) * 32768 + 1
        wanted[at:at + len(part)] |= part.astype(bool)[:len(wanted) - at]
    packed = np.packbits(wanted)

    @F.pandas_udf("binary")
    def packed_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hit, packer = np.unpackbits(packed).astype(bool), zstandard.ZstdCompressor()
        for texts, at in batches:
            yield pd.Series([packer.compress((t or "").encode("utf-8", "surrogatepass")) if hit[b] else None for t, b in zip(texts, at)], dtype=object)

    # Spark may compute a deterministic function again for the filter on its result, in a second Python process of each task.
    texts = (docs.select(F.col("doc_id").alias("id"), "text").withColumn("bit", bit)
             .select("id", packed_text.asNondeterministic()("text", "bit").alias("text")).where("text is not null"))
    sizes = members.join(nodes.select("id", "n"), "id").groupBy("grp").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    placed = (members.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("grp", "id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group, unpack = group.drop_duplicates("id"), zstandard.ZstdDecompressor().decompress
        sets = shingle_sets([unpack(t).decode("utf-8", "surrogatepass") for t in group["text"]], width)
        return pd.DataFrame(linked(group["id"].to_numpy(), sets, similar), columns=["a", "b"])

    return placed.join(texts, "id").groupBy("grp", "i", "j").applyInPandas(search, "a bigint, b bigint").distinct()


def components(edges: DataFrame) -> DataFrame:
    """id, root: the smallest id that the links reach. Each round takes the neighbours' roots, then the roots' own."""
    both = stored(edges.select(F.col("a").alias("id"), F.col("b").alias("to")).union(edges.select("b", "a")))
    roots = stored(both.groupBy("id").agg(F.least(F.min("to"), "id").alias("root")))
    while True:
        near = both.join(roots.select(F.col("id").alias("to"), "root"), "to").select("id", "root")
        lower = near.union(roots).groupBy("id").agg(F.min("root").alias("root"))
        after = stored(lower.join(roots.select(F.col("id").alias("root"), F.col("root").alias("next")), "root").select("id", F.col("next").alias("root")))
        if not after.join(roots.withColumnRenamed("root", "before"), "id").where("root != before").take(1):
            return after
        roots = after


def similar_documents(docs: DataFrame, width: int = WIDTH, similar: int = SIMILAR) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id that links reach).

    Two documents are linked when they have at least ``similar`` per cent of their ``width``-word shingles in common.
    Texts are lower-cased in A-Z and split at white space. A text of fewer than ``width`` words is one shingle;
    null, empty and blank texts have none and link with nothing. Doc_ids are whole numbers that name one
    row; rows without an id take the component of an equal set, if there is one. Other columns are
    ignored; an empty table gives no rows.
    """
    if width < 1 or not 67 <= similar <= 99:  # below 67, similar sets can have fewer than SHARED shingles in common
        raise ValueError(f"a width of at least 1 and a similarity from 67 to 99 are needed, not {width} and {similar}")
    outlines = stored(set_outlines(docs, common_shingles(docs, width), width, similar))
    nodes = stored(outlines.where("n > 0").groupBy("node", "n")
                   .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("lead").alias("lead")))
    members = stored(neighbourhoods(nodes.where("id is not null")))
    first = stored(with_first(closest(members)))
    edges = stored(links(docs, first, nodes, width, similar))
    found = components(edges)
    rest = stored(unfinished(members, first, found, nodes, similar))
    if rest.take(1):
        found = components(edges.union(links(docs, rest, nodes, width, similar)))
    named = stored(nodes.join(found, "id", "left").select("node", "copies", F.coalesce("root", "id").alias("component_id")))
    hot = hot_keys_from_counts(named, "node", "copies", 0.001, 1000)
    filled = join_split_hot(outlines.where("n > 0").select("doc_id", "n", "node"), named, "node", hot)
    return (filled.select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(outlines.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))))


def one_of_each(docs: DataFrame, width: int = WIDTH, similar: int = SIMILAR) -> DataFrame:
    """The documents without those similar to one that stays: the smallest doc_id of each component does."""
    dropped = stored(similar_documents(docs, width, similar).where("doc_id != component_id").select("doc_id"))
    return without_keys(docs, dropped, "doc_id")
