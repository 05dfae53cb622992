"""Similar documents against a comparison of every two sets, over made-up texts with graded edits."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ticketflow.llm import similarity_join
from ticketflow.llm.similarity_join import one_of_each, similar_documents


def shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width=4, similar=85):
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[k + 1:]:
            if a and b and 100 * len(a & b) >= similar * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def texts():
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 5)))
    made = [None, "", " \n", "a", "A", "a b c", "a b  c", "a b c d", "x " * 500, "X " * 70, "é É", "é é"]
    passage = [word() for _ in range(30)]
    for _ in range(25):
        base = [word() for _ in range(pick.choice((9, 20, 60, 150, 400)))]
        if pick.random() < 0.5:
            base[3:3] = passage
        for _ in range(pick.choice((1, 2, 3, 12, 30))):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 25))):
                at = pick.randrange(len(copy))
                copy[at:at + 1] = pick.choice(([], [word()], [copy[at], word()]))
            made.append(" ".join(copy))
    pick.shuffle(made)
    return list(enumerate(made, start=5))


@pytest.mark.parametrize("block", [similarity_join.BLOCK, 900])
def test_components_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id long, text string, n int, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    want = expected(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 50
    assert got == want
    if block == similarity_join.BLOCK:
        kept = one_of_each(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in want.values()})


def test_other_widths_and_similarities_equal_a_full_comparison(spark):
    rows = texts() + [(9000, "a b c d e f g h"), (9001, "a b c d e f g h i")]  # four of five shingles in common
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(rows, 5, 80)
    assert want != expected(rows) and want[9001] == (5, 9000)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 5, 80).collect()} == want
    with pytest.raises(ValueError):
        similar_documents(docs, 5, 50)


def test_no_rows_and_no_links(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, None), (None, "z")], "doc_id long, text string")
    assert similar_documents(docs.limit(0)).count() == 0
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(1, 5, 1), (2, 0, 2), (None, 1, None)}


def test_documents_that_stay_are_not_moved(spark):
    # Made-up texts of thirty numbers; 150 is a copy of 3.
    docs = spark.range(0, 200, 1, 4).selectExpr(
        "id as doc_id", "concat_ws(' ', transform(sequence(1, 30), x -> cast(hash(x, if(id = 150, 3, id)) as string))) as text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        places = {r.doc_id: r.place for r in one_of_each(docs).select("doc_id", F.spark_partition_id().alias("place")).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert places == {i: i // 50 for i in range(200) if i != 150}


def test_each_text_is_packed_once(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c e")], "doc_id long, text string")
    members = spark.createDataFrame([(1, 1), (1, 2)], "grp long, id long")
    nodes = spark.createDataFrame([(1, 1), (2, 1)], "id long, n long")
    plan = similarity_join.links(docs, members, nodes, 4, 85)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
