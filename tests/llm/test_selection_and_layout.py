"""Exact duplicates, mixing and sharding against plain Python over small rows built here."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ticketflow.llm import exact_dedup
from ticketflow.llm.exact_dedup import chunk_recipes, exact_duplicates, without_copies
from ticketflow.llm.mixing import mix_sizes, mixed_documents
from ticketflow.llm.sharding import shard_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string"
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def rows():
    long_text = " ".join(f"word{i * 7919 % 1013} in a row" for i in range(3000))
    texts = ["A b c", "a B C", "a b c ", None, "", "É x", "é x", long_text, long_text.upper(), long_text + "!", "x" * 20000,
             "x" * 20001, "X" * 20000, "İstanbul", "퟿\n\t", "one\x0btwo three"] + ["same text here"] * 40
    return [(i, t, None, [None, "b", "a", "", "é"][i % 5] if i < 16 else "big", None, 1, "s") for i, t in enumerate(texts)]


def test_equal_texts_share_the_largest_id(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    groups = defaultdict(list)
    for r in rows():
        groups[(r[1] or "").translate(UPPER)].append(r[0])
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = {tuple(r)[:5] for r in exact_duplicates(docs).collect()}
    assert got == want
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_that_share_an_identifier_are_told_apart(spark, monkeypatch):
    docs = spark.createDataFrame(rows(), SCHEMA)
    want = {tuple(r) for r in exact_duplicates(docs).collect()}
    plain = chunk_recipes

    def few_identifiers(docs):
        return plain(docs).withColumn("parts", F.transform("parts", lambda p: F.struct((p.id % 3).alias("id"), p.check)))

    monkeypatch.setattr(exact_dedup, "chunk_recipes", few_identifiers)
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want


def test_groups_need_the_identifiers(spark, monkeypatch):
    plain = chunk_recipes
    monkeypatch.setattr(exact_dedup, "chunk_recipes", lambda docs: plain(docs).withColumn("parts", F.slice("parts", 1, 0)))
    with pytest.raises(Exception, match="same list of chunks"):
        exact_duplicates(spark.createDataFrame(rows(), SCHEMA)).collect()


def test_chunks_cover_the_text_and_follow_its_content(spark):
    pick = random.Random(5)
    text = " ".join("".join(pick.choice("aeioubcdfglmnrst") for _ in range(pick.randint(2, 9))) for _ in range(8000))
    docs = spark.createDataFrame([(1, text), (2, "Some new opening words. " + text)], "doc_id long, text string")
    parts = {r.doc_id: {p.id for p in r.parts} for r in chunk_recipes(docs).collect()}
    assert len(parts[1]) > 20
    assert len(parts[1] & parts[2]) > 0.8 * len(parts[1])


def test_mix_meets_its_targets(spark):
    made = [(i, " ".join(["w"] * (1 + i * 37 % 90)), None, f"s{i % 3}" if i % 10 else None, None, 1, "s") for i in range(3000)]
    made += [(5000, None, None, "empty", None, 1, "s"), (5001, "w " * 9000, None, "s1", None, 1, "s")]
    docs = spark.createDataFrame(made, SCHEMA)
    out = mix_sizes(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    out["source"] = out["source"].fillna("~")
    sizes = out.groupby("source")["size"].sum().to_dict()
    order = sorted(sizes)
    weights, left, free = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), set(order)
    target = {}
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if 2 * sizes[s] <= weights[s] * level}
        if not full:
            target |= {s: weights[s] * level for s in free}
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    for s, part in out.groupby("source"):
        assert abs(part["target"].iloc[0] - target[s]) < 1e-6 * max(1, target[s])
        assert abs(part["taken"].sum() - target[s]) <= part["size"].max()
        assert (part["taken"] <= 2 * part["size"]).all()
    again = mixed_documents(docs)
    assert again.columns == docs.columns
    counted = {r[0]: r[1] for r in again.groupBy("doc_id").count().collect()}
    assert counted == {r.doc_id: r.copies for r in out.itertuples() if r.copies}
    assert mix_sizes(docs.limit(0)).count() == 0


def test_documents_stay_where_they_are(spark):
    """Texts are only moved for possible copies and small sources, even if no table is small enough for a broadcast of Spark's own choice."""
    docs = spark.range(0, 4000, 1, 4).selectExpr(
        "id as doc_id", "concat('Text number ', if(id = 150, 3, id)) as text", "if(id % 2 = 0, 'even', 'odd') as source")
    few = docs.where("doc_id < 8").withColumns({"doc_id": F.col("doc_id") + 9000, "source": F.lit("few"), "text": F.concat("text", F.lit("!"))})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = {r.doc_id: r.place for r in without_copies(docs).select("doc_id", F.spark_partition_id().alias("place")).collect()}
        mixed = [(r.doc_id, r.place) for r in mixed_documents(docs.union(few)).select("doc_id", F.spark_partition_id().alias("place")).collect()]
        copies = {r.doc_id: r.copies for r in mix_sizes(docs.union(few)).collect() if r.copies}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == {i: i // 1000 for i in range(4000) if i != 3}
    assert Counter(i for i, _ in mixed) == copies and max(copies) > 9000
    assert {(i, place) for i, place in mixed if i < 4000} == {(i, i // 1000) for i in copies if i < 4000}


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    for docs in (spark.createDataFrame(rows(), SCHEMA), spark.range(20011).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))):
        out = shard_rows(docs, 16).toPandas()
        assert len(out) == docs.count()
        counts = out.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"]).reindex(range(16), fill_value=0)
        assert counts["count"].max() - counts["count"].min() <= 1
        assert all(r["min"] == 0 and r["max"] == r["count"] - 1 == r["nunique"] - 1 for _, r in counts.iterrows() if r["count"])
    assert shard_rows(docs.limit(0)).count() == 0
    out = shard_rows(spark.createDataFrame([(1, "é"), (2, None)], "doc_id long, text string"), 16).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in out} == {(1, 3, zlib.crc32("é".encode())), (2, 1, 0)}


def test_most_rows_stay_where_the_ring_puts_them(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before = shard_rows(docs, 16).select("doc_id", F.col("shard").alias("before"))
    moved = shard_rows(docs.where("doc_id % 50 > 0"), 16).join(before, "doc_id").where("shard != before").count()
    assert moved < 0.1 * 20000


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'x' as text")
    before = shard_rows(docs, 16).select("doc_id", F.col("shard").alias("before"))
    moved = shard_rows(docs, 17).join(before, "doc_id").where("shard != before").count()
    assert moved < 3_000
