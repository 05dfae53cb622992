"""The strongest phrases of each language: words that stand together more often than their parts explain.

A phrase of two or three words scores by its weakest cut into two parts: occurrences squared over the product
of the parts' occurrences. Counting all runs of three words is the costly part, and nearly all of them score
far too low, so phrases grow best first:

1. Words are counted, then pairs. A phrase can't be more frequent than its parts, so rare ones are never grown.
2. A pair's count bounds the score of everything that begins with it: ``count(pair) / count(first word)``.
   Only pairs whose bound reaches the limit are grown to the right. Pairs whose own score reaches it are grown to
   the left too, since a longer phrase that occurs nearly as often replaces them.
3. The limit starts at the score of a fixed rank among the pairs. A language is settled when enough phrases at or
   above the limit survive; for the others the limit falls and the frontier grows.

The frontier reaches the scan as a bit table of fixed size. A false hit only counts a phrase that needn't be.

Phrases are counted by their words' identifiers, 64-bit hashes of language and word, which move faster than words. All
words are known before the first pair is counted, so an identifier that several words share is found and replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import written
from ticketflow.operators.skew import hot_keys_from_counts, join_split_hot

TOP = 2000
LEAST = 10  # occurrences of a phrase
REPLACES = 50  # per cent of a phrase's occurrences that lie in a longer one, which replaces it
MARKS = ",;:!?\n\x0b\x0c\r"  # like a full stop, they end a piece
BITS = 1 << 23
ID_BITS = -1  # all bits of a hash
FIRST_RANK, WIDER = 2, 16  # the first limit's rank among pairs, and the later ones', as multiples of the phrases wanted


def word_runs(docs: DataFrame) -> DataFrame:
    """lang, w1, w2, w3: every word with the two after it, null beyond the end of its piece."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.translate(F.coalesce("text", F.lit("")), upper + "\t" + MARKS, lower + " " + "." * len(MARKS))
    words = F.array_remove(F.split(F.replace(text, F.lit("."), F.lit(" . ")), " +"), "")
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), words.alias("w1"))
    rows = rows.select("lang", F.inline(F.arrays_zip("w1", F.slice("w1", 2, F.size("w1")).alias("w2"), F.slice("w1", 3, F.size("w1")).alias("w3"))))
    second = F.nullif("w2", F.lit("."))
    return rows.where("w1 != '.'").select("lang", "w1", second.alias("w2"), F.when(second.isNotNull(), F.nullif("w3", F.lit("."))).alias("w3"))


def word_id(word: str, shared: Column | None = None) -> Column:
    """The word's identifier; words with one in ``shared`` get another."""
    first = F.xxhash64("lang", word).bitwiseAND(F.lit(ID_BITS))
    return first if shared is None else F.when(F.array_contains(shared, first), F.xxhash64(word, "lang", F.lit("other"))).otherwise(first)


def score(a: str, l: str, r: str) -> Column:
    """A million times a * a / (l * r), rounded down; decimals are exact where products pass 64 bits."""
    return F.expr(f"""(1000000BD * cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)))
                      div (cast({l} as decimal(18,0)) * cast({r} as decimal(18,0)))""")


def bit_table(pairs: DataFrame) -> Column:
    """One bit for the hash of each pair p1, p2, as an array of numbers."""
    bits = (pairs.select(F.pmod(F.xxhash64("p1", "p2"), F.lit(BITS)).alias("at"))
            .selectExpr("cast(at div 64 as int) as i", "shiftleft(1L, cast(at % 64 as int)) as bit"))
    every = pairs.sparkSession.range(BITS >> 6).select(F.col("id").cast("int").alias("i"), F.lit(0).cast("long").alias("bit"))
    table = bits.union(every).groupBy("i").agg(F.bit_or("bit").alias("bit"))
    return table.agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "bit"))), lambda x: x.bit)).scalar()


def marked(table: Column, first: str, second: str) -> Column:
    at = F.pmod(F.xxhash64(first, second), F.lit(BITS))
    return F.getbit(F.get(table, F.shiftright(at, 6).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1


def with_limit(rows: DataFrame, limits: DataFrame, sizes: DataFrame) -> DataFrame:
    """``rows`` of the languages in ``limits`` with their limit; one language may hold most rows."""
    return join_split_hot(rows, limits, "lang", hot_keys_from_counts(sizes, "lang", "n", 0.001, 1))


class Counts:
    """Frequent words and pairs of a table, and the longer phrases grown from them."""

    def __init__(self, docs: DataFrame):
        self.runs = word_runs(docs)
        every = written(self.runs.groupBy("lang", F.col("w1").alias("word")).agg(F.count(F.lit(1)).alias("f")))
        ids = every.select(word_id("word").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        # About n * n / 2^65 among n words: a few among ten billion.
        shared = [r.id for r in ids.where("n > 1").collect()]
        self.shared = F.lit(shared) if shared else None
        self.sizes = written(every.groupBy("lang").agg(F.sum("f").alias("n")))
        self.words = written(every.where(F.col("f") >= LEAST).select("lang", "word", "f", word_id("word", self.shared).alias("id")))
        found = self._counted(self.runs.where(F.col("w2").isNotNull()), 2)
        found = self._with_word(self._with_word(found, "p1", "l", "lang"), "p2", "r")
        self.pairs = written(found.withColumn("score", score("a", "l", "r")).withColumn("bound", F.expr("(1000000BD * a) div l")))

    def _counted(self, runs: DataFrame, length: int) -> DataFrame:
        """p1, p2, ..., a: phrases with LEAST occurrences."""
        ids = [word_id(f"w{k}", self.shared).alias(f"p{k}") for k in range(1, length + 1)]
        return runs.select(*ids).groupBy(*[f"p{k}" for k in range(1, length + 1)]).agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= LEAST)

    def _with_word(self, rows: DataFrame, part: str, name: str, *more: str) -> DataFrame:
        return rows.join(self.words.select(F.col("id").alias(part), F.col("f").alias(name), *more), part)

    def grown(self, right: Column, left: Column) -> DataFrame:
        """Phrases of three words that begin with a pair marked in ``right`` or end with one in ``left``."""
        first, second, third = [word_id(f"w{k}", self.shared) for k in (1, 2, 3)]
        runs = self.runs.where(F.col("w3").isNotNull()).select(first.alias("p1"), second.alias("p2"), third.alias("p3"))
        rows = (runs.where(marked(right, "p1", "p2") | marked(left, "p2", "p3")).groupBy("p1", "p2", "p3")
                .agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= LEAST))
        rows = self._with_word(self._with_word(rows, "p1", "f1", "lang"), "p3", "f3")
        rows = rows.join(self.pairs.select("p1", "p2", F.col("a").alias("f12")), ["p1", "p2"])
        rows = rows.join(self.pairs.select(F.col("p1").alias("p2"), F.col("p2").alias("p3"), F.col("a").alias("f23")), ["p2", "p3"])
        cuts = [F.struct(score("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
                for k, (l, r) in enumerate((("f1", "f23"), ("f12", "f3")))]
        return rows.withColumn("cut", F.least(*cuts)).select("lang", "p1", "p2", "p3", "a", "cut.l", "cut.r", "cut.score")

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their words as ``phrase``."""
        for k in (1, 2, 3):
            rows = rows.join(self.words.select(F.col("id").alias(f"p{k}"), F.col("word").alias(f"w{k}")), f"p{k}", "left")
        return rows.withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3")).select("lang", "phrase", "a", "l", "r", "score")


def survivors(pairs: DataFrame, longer: DataFrame) -> DataFrame:
    """The pairs that no longer phrase replaces."""
    parts = F.inline(F.array(F.struct("p1", "p2"), F.struct(F.col("p2").alias("p1"), F.col("p3").alias("p2"))))
    inside = longer.select("a", parts).groupBy("p1", "p2").agg(F.max("a").alias("most"))
    return pairs.join(inside, ["p1", "p2"], "left").where(f"most is null or 100 * most < {REPLACES} * a").select(*pairs.columns)


def top_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """One row per phrase: lang, rank, phrase, a, l, r, n, score; the first ``top`` phrases of each language.

    Texts are lower-cased in A-Z; phrases don't cross ``.,;:!?`` or line ends. ``a`` counts the phrase, ``l`` and ``r``
    the two parts of its weakest cut, ``n`` the language's words; the score is a million at most. Phrases rank by
    score, then count, then bytes. Null texts count as empty, a null language as ``und``. Repeated rows count as
    often as they occur. Other columns are ignored; without phrases, or rows, the result is empty.
    """
    counts = Counts(docs)
    pairs, sizes = counts.pairs, counts.sizes
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    open_langs, rank, every = sizes.select("lang"), FIRST_RANK * top, None
    while open_langs.take(1):
        # Without that many pairs the limit is zero, and everything is grown.
        reached = pairs.join(open_langs, "lang", "left_semi").withColumn("n", F.row_number().over(best)).where(F.col("n") <= rank)
        limits = reached.groupBy("lang").agg(F.max("n").alias("n"), F.min("score").alias("limit"))
        limits = written(limits.select("lang", F.when(F.col("n") < rank, F.lit(0)).otherwise(F.col("limit")).cast("long").alias("limit")))
        near = written(with_limit(pairs, limits, sizes).where("bound >= limit"))
        longer = written(counts.grown(bit_table(near), bit_table(near.where("score >= limit"))))
        good = near.where("score >= limit").withColumn("p3", F.lit(None).cast("long")).select(*longer.columns)
        found = survivors(good, longer).union(with_limit(longer, limits, sizes).where("score >= limit").select(*longer.columns))
        found = written(counts.named(found).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top))
        full = found.groupBy("lang").agg(F.max("rank").alias("n")).where(F.col("n") == top).select("lang")
        done = written(full.union(limits.where("limit = 0").select("lang")).distinct())
        settled = found.join(done, "lang", "left_semi")
        every = settled if every is None else every.union(settled)
        open_langs, rank = limits.join(done, "lang", "left_anti").select("lang"), rank * WIDER
    if every is None:
        every = counts.named(pairs.withColumn("p3", F.lit(None).cast("long"))).withColumn("rank", F.lit(0)).limit(0)
    return every.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
