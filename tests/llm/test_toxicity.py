"""Toxicity scores on small made-up documents: invented words stand in for insults."""

import random

import numpy as np
import pandas as pd
import pytest

from ticketflow.llm.toxicity import WINDOW, Emissions, Model, clean_documents, fit, passes, score_documents, sigmoid


def corpus(seed: int, n: int):
    """Texts of random words; every fifth has two to four words that begin with one of two made-up insults."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdefghijklm") for _ in range(pick.randint(2, 8)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(pick.randint(20, 150))]
        if i % 5 == 0:
            for _ in range(pick.randint(2, 4)):
                words[pick.randrange(len(words))] = pick.choice(("zorky", "quxle")) + pick.choice(("", "n", "st", "ing", "e"))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_marginals_equal_enumeration():
    pick = np.random.default_rng(1)
    e, step = pick.normal(size=(3, 6)), pick.normal(size=(2, 2))
    before, after = passes(e, step)
    for row, got in zip(e, sigmoid(before + after)):
        weight, marked = 0.0, np.zeros(6)
        for bits in range(64):
            y = [bits >> k & 1 for k in range(6)]
            w = np.exp(sum(a * b for a, b in zip(y, row)) + sum(step[a, b] for a, b in zip(y, y[1:])))
            weight, marked = weight + w, marked + w * np.array(y)
        assert np.allclose(got, marked / weight)


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(1, 1500)
    docs = spark.createDataFrame([(i, t, "x", None, 5.0) for i, t, _ in rows], "doc_id long, text string, lang string, score string, toxic double")
    labels = spark.createDataFrame([(i, y, 1) for i, _, y in rows], "doc_id long, toxic int, quality int")
    got = {r.doc_id: r for r in score_documents(docs, labels).collect()}
    assert len(got) == len(rows)
    held = [(y, got[i].predicted) for i, _, y in rows if got[i].held_out]
    assert 200 < len(held) < 400
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    spans = [(rows[i][1][s.start:s.end]) for i in got for s in got[i].spans]
    assert spans and sum(s.startswith(("zorky", "quxle")) for s in spans) > 0.95 * len(spans)
    kept = clean_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.score < 0.5}


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "a" * 50000), (5, "word " * 30000), (None, "x"), (5, "İ ẞ é"), (7, "12 34")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    out = score_documents(docs, labels).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    assert score_documents(docs.limit(0), labels).count() == 0


def test_long_texts_score_by_their_words_not_their_length():
    rows = corpus(2, 1500)
    model = fit([t for _, t, _ in rows], [y for *_, y in rows])
    long_clean = " ".join(t for _, t, y in corpus(3, 400) if not y)
    assert model.score(pd.Series([long_clean]), Emissions(model.weights)).score[0] < 0.5


@pytest.mark.parametrize("strength", [0.5, 3.0])
def test_the_chain_runs_through_texts_of_any_length(strength):
    pick = np.random.default_rng(4)
    step = np.array([[strength, -strength], [-strength, strength]])
    lengths = [0, 1, WINDOW - 1, WINDOW, WINDOW + 1, 5 * WINDOW, 0, 1000]
    texts = [[f"{i} {k}" for k in range(n)] for i, n in enumerate(lengths)]
    scores = {w: float(pick.normal()) for text in texts for w in text}
    got, _ = Model(np.zeros(1), step, np.zeros(3)).marginals(texts, scores)
    want = []
    for text in texts:
        e = np.array([[scores[w] for w in text]])
        if text:
            before, after = passes(e, step)  # the whole text as one row
            want += sigmoid(before + after)[0].tolist()
    assert np.allclose(got, want, atol=1e-3)


def test_spans_mark_the_right_words_where_lower_casing_changes_lengths():
    rows = corpus(5, 1500)
    model = fit([t for _, t, _ in rows], [y for *_, y in rows])
    text = "İstanbul abc zorky def ghi"  # invented words, as above
    (span,) = model.score(pd.Series([text]), Emissions(model.weights)).spans[0]
    assert text[span["start"]:span["end"]] == "zorky"
