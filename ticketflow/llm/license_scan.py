"""Licence scan by diagonal voting.

Every run of three words of a text is joined to the places where licence wordings have the same run.
All hits of one occurrence lie on one diagonal (text position less wording position), so counting hits
per diagonal finds it in one pass; words inserted into or dropped from a notice shift the rest of it to
a neighbouring diagonal, and those are merged before the span is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import ascii_lower, split_words, stored

#: Whatever is neither a digit, a lower-case letter nor outside ASCII separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
#: Diagonals at most this many words apart belong to one occurrence.
SHIFT = 4
#: Share of a notice's wording that a span must hold, and of the span's own words that must match.
COVERED, DENSE = 0.6, 0.5

#: Short phrases that name a licence; they count only word for word.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Opening sentences of common licence notices, matched even where some words differ.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def grams(words: Column) -> Column:
    """One hash for each run of ``GRAM`` words, in order; ``words`` must be a plain column."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, GRAM)]))


def wordings(spark: SparkSession) -> DataFrame:
    """gram, at, n_grams, wording, label, exact: every run of words of the phrases and notices."""
    known = [(label, text, True) for label, text in PHRASES.items()] + [(label, text, False) for label, text in NOTICES]
    rows = F.array(*[F.struct(F.lit(n).alias("wording"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("exact"))
                     for n, (label, text, exact) in enumerate(known)])
    words = spark.range(1).select(F.inline(rows)).withColumn("words", F.split("text", " "))
    return (words.withColumn("grams", grams(F.col("words"))).withColumn("n_grams", F.size("grams"))
            .select("wording", "label", "exact", "n_grams", F.posexplode("grams").alias("at", "gram")))


def licence_places(docs: DataFrame) -> DataFrame:
    """doc_id, label, exact, first_word, score: one row per occurrence of a phrase or notice."""
    words = docs.select("doc_id", split_words(ascii_lower(F.col("text")), SEPARATOR).alias("words"))
    runs = words.select("doc_id", F.posexplode(grams(F.col("words"))).alias("place", "gram"))
    # As many rows as the wordings above have words.
    hits = runs.join(F.broadcast(wordings(docs.sparkSession)), "gram")
    lines = (hits.groupBy("doc_id", "wording", "label", "exact", "n_grams", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("ats"), F.min("place").alias("first"), F.max("place").alias("last")))
    lines = stored(lines)
    whole = lines.where(F.col("exact") & (F.size("ats") == F.col("n_grams")))
    along = Window.partitionBy("doc_id", "wording").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True))
    merged = (lines.where(~F.col("exact")).withColumn("new", apart.cast("int")).withColumn("span", F.sum("new").over(along))
              .groupBy("doc_id", "wording", "label", "exact", "n_grams", "span")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    score = F.col("votes") / F.col("n_grams")
    verified = merged.where((score >= COVERED) & (F.col("votes") >= DENSE * (F.col("last") - F.col("first") + 1)))
    return (whole.select("doc_id", "label", "exact", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("score"))
            .unionByName(verified.select("doc_id", "label", "exact", F.col("first").alias("first_word"), score.alias("score"))))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are the smallest and
    largest of their start words (from 0; null without one), ``labels`` adds what the notices find and
    ``score`` is the largest share of a wording found. Documents without a finding have empty labels and
    score 0. Null text counts as empty. Rows with equal ids share the findings of all of them. Other
    columns are ignored; an empty table gives no rows.
    """
    places = licence_places(docs)
    start = F.when(F.col("exact"), F.col("first_word"))
    joined = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    found = places.groupBy(F.col("doc_id").alias("__id")).agg(
        F.count(start).alias("n_base"), F.min(start).cast("long").alias("first_word"), F.max(start).cast("long").alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("score").alias("score"))
    counts = docs.select("doc_id", F.size(split_words(ascii_lower(F.col("text")), SEPARATOR)).cast("long").alias("n_words"))
    return (counts.join(found, F.col("doc_id").eqNullSafe(F.col("__id")), "left").drop("__id")
            .fillna(0, ["n_base"]).fillna(0.0, ["score"]).fillna("", ["base_labels", "labels"])
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
