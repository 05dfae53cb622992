"""Quality rules: fixed limits on word counts and repetition, then robust multivariate outliers.

For each language and source, a minimum-covariance-determinant estimate describes the ordinary
documents by a few transformed statistics: from several starts, the estimate is refitted to the documents
nearest to it, and the one with the least determinant is taken. A document whose Mahalanobis distance is
beyond ``LIMIT`` is rejected, whichever combination of statistics makes it unusual.

A few documents say little about how far a source's documents usually vary. The fewer there are, the more the
covariance of all groups counts, without a size at which the rule changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import split_words, stored

#: Transformed statistics and the least standard deviation assumed of each: most sources have no
#: symbols or repeated lines at all, which alone must not make a single one an outlier, and a short text
#: that says one line twice is ordinary. The largest value of each is far enough out to be rejected on its own.
SCALES = {"word_length": 0.024, "symbols": 0.038, "capitals": 0.038, "repeated_lines": 0.105, "repeated_words": 0.1}
TOGETHER = 0.6  # least correlation assumed of the last two: a repeated line repeats its words too, which isn't twice as unusual
CORE = 0.75  # share of a group's documents that the estimate is fitted to
STEPS = 2  # from each start; the best takes one more
PRIOR = 50  # a group of so many documents trusts its own covariances as much as those of all groups
PARTS = 64  # tasks that a large group's rows are dealt over
CHI2_MEDIAN = 4.351  # of 5 degrees of freedom
LIMIT = 50.0  # squared distance; texts' statistics have heavier tails than the normal distribution's


def repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words within a run of three that occurs again in ``words``."""
    runs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    docs = docs.withColumn("runs", runs)
    again = F.size(F.array_distinct("runs")) < F.size("runs")
    # Sorted by hash, equal runs are neighbours.
    docs = docs.withColumn("ordered", F.when(again, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i, step: F.coalesce(F.get("ordered", i + step)["h"] == x["h"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("ordered", lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["i"]))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda s, p: F.struct((s["n"] + 3 - F.greatest(s["end"] - p, F.lit(0))).alias("n"), (p + 3).alias("end")),
                          lambda s: s["n"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("runs", "ordered")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    left = lambda drop: F.length(F.regexp_replace(text, drop, "")).cast("long")
    counted = docs.select("doc_id", "lang", "source", split_words(text).alias("words"), lines.alias("lines"),
                          left(r"[^#*$%&|<>]+").alias("n_symbols"), left(r"\P{Lu}+").alias("n_capitals"))
    return repeated_words(counted).select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words")


def transformed() -> list[Column]:
    """Lengths by their logarithm, shares by their square root, in units of SCALES."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    values = {"word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
              "symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
              "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words")}
    return [(values[name] / scale).alias(f"x{i}") for i, (name, scale) in enumerate(SCALES.items())]


DIMS = range(len(SCALES))


def least(i: int, j: int) -> float:
    """What is added to the covariance of two statistics, in units of SCALES."""
    return 1.0 if i == j else TOGETHER if (i, j) == (4, 3) else 0.0


def in_parts(groups: DataFrame) -> DataFrame:
    """Each row of ``groups`` for every part, so that joining on the part too never brings a large group into one task."""
    return groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


PAIRS = [(i, j) for i in DIMS for j in DIMS[:i + 1]]


def factored(estimates: DataFrame) -> DataFrame:
    """grp, n, the means m0.., the covariances c00.., their Cholesky factor l00.. and determinant."""
    for j in DIMS:
        for i in DIMS[j:]:
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    size = sum((F.log(f"l{i}{i}") for i in DIMS), F.lit(0.0))
    return stored(estimates.select("grp", "n", *[f"m{i}" for i in DIMS], *[f"{x}{i}{j}" for x in "cl" for i, j in PAIRS], size.alias("log_det")))


def moments(rows: DataFrame) -> DataFrame:
    """Numbers of rows, means and covariances."""
    sums = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in DIMS],
                                   *[F.covar_pop(f"x{i}", f"x{j}").alias(f"v{i}{j}") for i, j in PAIRS])
    return sums.select("grp", "n", *[f"m{i}" for i in DIMS], *[(F.col(f"v{i}{j}") + least(i, j)).alias(f"c{i}{j}") for i, j in PAIRS])


def starts(rows: DataFrame) -> DataFrame:
    """Medians with squared interquartile ranges, medians with equal ranges, and plain means and covariances.
    ``grp`` begins with the start's number."""
    quartiles = stored(rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in DIMS]))
    spread = lambda i: F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2)
    medians = lambda vary: quartiles.select("grp", "n", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in DIMS],
                                            *[((vary(i) if i == j else F.lit(0.0)) + least(i, j)).alias(f"c{i}{j}") for i, j in PAIRS])
    begun = [medians(spread), medians(lambda i: F.lit(0.0)), moments(rows)]
    return reduce(DataFrame.union, [start.withColumn("grp", F.concat(F.lit(str(k)), "grp")) for k, start in enumerate(begun)])


def distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``d2``, the squared Mahalanobis distance from the row's group."""
    far = rows.join(in_parts(estimates), ["grp", "part"])
    for i in DIMS:
        part = F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{j}") * F.col(f"y{j}") for j in range(i)), F.lit(0.0))
        far = far.withColumn(f"y{i}", part / F.col(f"l{i}{i}"))
    return far.select(*rows.columns, sum((F.col(f"y{i}") * F.col(f"y{i}") for i in DIMS), F.lit(0.0)).alias("d2"))


def concentrate(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """A step towards the least determinant: refits to the ``CORE`` nearest documents of each group."""
    far = distances(rows, estimates)
    edges = far.groupBy("grp").agg(F.percentile_approx("d2", CORE).alias("edge"))
    return factored(moments(far.join(in_parts(edges), ["grp", "part"]).where("d2 <= edge")))


def least_determinant(rows: DataFrame) -> DataFrame:
    """The best estimate of each group over all starts, which go side by side."""
    tried = factored(starts(rows))
    repeated = rows.withColumn("grp", F.explode(F.array(*[F.concat(F.lit(k), "grp") for k in "012"])))
    for _ in range(STEPS):
        tried = concentrate(repeated, tried)
    start, group = F.substring("grp", 1, 1), F.expr("substring(grp, 2)")
    best = tried.groupBy(group.alias("grp")).agg(
        F.min_by(F.struct(*tried.columns[1:]), F.struct(F.round("log_det", 9), start)).alias("best"))
    return concentrate(rows, best.select("grp", "best.*"))


def steadied(estimates: DataFrame) -> DataFrame:
    """Covariances drawn towards the average of all groups, the more the smaller a group is."""
    common = estimates.agg(*[(F.sum(F.col("n") * F.col(f"c{i}{j}")) / F.sum("n")).alias(f"c{i}{j}") for i, j in PAIRS]).first()
    own = F.col("n") / (F.col("n") + PRIOR)
    return factored(estimates.select("grp", "n", *[f"m{i}" for i in DIMS], *[
        (own * F.col(f"c{i}{j}") + (1 - own) * F.lit(common[f"c{i}{j}"]).cast("double")).alias(f"c{i}{j}") for i, j in PAIRS]))


def outlier_distances(stats: DataFrame) -> DataFrame:
    """doc_id and ``distance``: squared, in units in which at least half of a group's documents have at most CHI2_MEDIAN."""
    group = F.concat(F.coalesce(F.concat(F.lit("l"), "lang"), F.lit("")), F.lit("\n"), F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
    part = F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(PARTS)).cast("int")
    rows = stored(stats.select("doc_id", group.alias("grp"), part.alias("part"), *transformed()))
    far = distances(rows, steadied(least_determinant(rows)))
    scale = far.groupBy("grp").agg((F.greatest(F.percentile_approx("d2", 0.5), F.lit(CHI2_MEDIAN)) / CHI2_MEDIAN).alias("scale"))
    return far.join(in_parts(scale), ["grp", "part"]).select("doc_id", (F.col("d2") / F.col("scale")).alias("distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance.

    ``base_failed``: under 50 words, or over half of them in repeated runs of three. The others are kept
    unless they are outliers among their language and source; null languages and sources are groups of
    their own, and a document alone in its group is no outlier. Null text counts as empty. Rows with equal ids are kept only if all of them pass. Other
    columns are ignored; an empty table gives no rows.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stored(text_statistics(docs).withColumn("base_failed", failed))
    far = outlier_distances(stats.where(~F.col("base_failed"))).groupBy(F.col("doc_id").alias("__id")).agg(F.max("distance").alias("distance"))
    return (stats.join(far, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True))).alias("kept"), "distance"))
