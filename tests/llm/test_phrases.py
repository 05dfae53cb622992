"""The strongest phrases against a plain count of every phrase, over made-up texts."""

import random
import re
from collections import Counter

import pytest

from ticketflow.llm import phrases as P


def expected(rows, top):
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in f.items():
        if len(words) > 1 and a >= 10:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang, tuple(words)] = (score, a, l, r)
    replaced = {(lang, w[i:i + 2]) for (lang, w), (_, a, _, _) in found.items() if len(w) == 3 for i in (0, 1)
                if 100 * a >= 50 * f[(lang, *w[i:i + 2])]}
    out = []
    for lang in total:
        mine = sorted((-s, -a, " ".join(w).encode(), l, r) for (g, w), (s, a, l, r) in found.items() if g == lang and (g, w) not in replaced)
        out += [(lang, i, w.decode(), -a, l, r, total[lang], -s) for i, (s, a, w, l, r) in enumerate(mine[:top], start=1)]
    return sorted(out)


def texts():
    pick = random.Random(4)
    words = ["".join(pick.choice("abcdefgé") for _ in range(pick.randint(1, 4))) for _ in range(60)] + ["."]
    fixed = ["new york city", "New York", "ad hoc", "ping ping ping ping", "in spite of", "à la carte", "x\ty"]
    rows = [("en", None), (None, ""), ("de", "."), ("fr", "a" * 9), ("en", " \t\n,,;")]
    for lang, n in (("en", 400), ("de", 100), (None, 60)):
        for _ in range(n):
            made = [min(pick.choice(words), pick.choice(words)) if pick.random() < 0.8 else pick.choice(fixed) for _ in range(pick.randint(1, 60))]
            rows.append((lang, "".join(w + pick.choice((" ", " ", " ", "  ", ", ", "\n", "! ")) for w in made)))
    return rows


@pytest.mark.parametrize("top, rank", [(2000, 2), (40, 1), (7, 1)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, top, rank):
    monkeypatch.setattr(P, "FIRST_RANK", rank)
    monkeypatch.setattr(P, "WIDER", 3)
    rows = texts()
    docs = spark.createDataFrame([(lang, t, 1, "p") for lang, t in rows], "lang string, text string, n int, phrase string")
    want = expected(rows, top)
    assert len({r[0] for r in want}) == 3 and any(r[2].count(" ") == 2 for r in want)
    assert sorted(tuple(r) for r in P.top_phrases(docs, top).collect()) == want


def test_words_with_the_same_identifier_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(P, "ID_BITS", 63)
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in P.top_phrases(docs).collect()) == expected(rows, P.TOP)


def test_large_counts_are_exact(spark):
    a, l, r = 3_000_000_019, 3_000_000_021, 3_100_000_007
    counts = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert counts.select(P.score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (l * r)


def test_no_rows_and_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two. three"), (None, None)], "lang string, text string")
    assert P.top_phrases(docs).count() == 0
    assert P.top_phrases(docs.limit(0)).count() == 0
