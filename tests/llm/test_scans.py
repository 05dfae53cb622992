"""Licence scan and quality rules against plain Python over small rows built here."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketflow.llm.license_scan import NOTICES, PHRASES, scan_licences
from ticketflow.llm.quality_rules import TOGETHER, judge_quality, outlier_distances, text_statistics, transformed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, words int"
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
WORDS = ["the", "mit", "license", "under", "cc", "by", "nc", "apache", "version", "2", "é", "MIT", "Under", "THE", "License", "CC-BY-NC", "\n", "2.0"]


def texts():
    pick = random.Random(3)
    made = ["", None, " ", "cc by nc", "CC BY-NC 4.0", "under the mit licensed", "Apache License, Version 2.0!", "mit", "cc cc by nc by nc cc by nc",
            "under the mit license " * 400, "a", "a b", "apache license versıon 2", "x" * 30000]
    return made + [" ".join(pick.choice(WORDS) for _ in range(pick.randint(1, 60))) for _ in range(150)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, None, 0, "x", 1) for i, t in enumerate(rows)], SCHEMA)


def test_phrases_are_found_wherever_their_words_stand(spark):
    got = {r.doc_id: r for r in scan_licences(frame(spark, texts())).collect()}
    assert len(got) == len(texts())
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(at, label) for label, phrase in PHRASES.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [p[0] for p in places]
        labels = sorted({p[1] for p in places})
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(labels) and set(labels) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert scan_licences(frame(spark, ["a"]).limit(0)).count() == 0


def test_notices_with_changed_words_are_found(spark):
    notice = NOTICES[0][1].split()
    changed = "Intro words. " + " ".join(notice[:9] + ["new", "words"] + notice[9:20] + notice[21:])
    r = scan_licences(frame(spark, [changed, " ".join(notice[:8]), "the license is the software of any person " * 30])).orderBy("doc_id").collect()
    assert [x.labels for x in r] == ["mit", "", ""]
    assert [x.n_base for x in r] == [0, 0, 0] and 0.6 <= r[0].score < 1


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_match_a_plain_count(spark):
    pick = random.Random(4)
    made = texts() + ["a b c a b c", "a a a a", "a b\na b\n \n\t\na b", "𝔘𝔫 #$ |x|", "\n\n", "w\x0bv\x0cu", "one two " * 9000]
    made += [" ".join(pick.choice("abc") for _ in range(pick.randint(1, 80))) for _ in range(60)]
    got = {r.doc_id: r for r in judge_quality(frame(spark, made)).collect()}
    for i, text in enumerate(made):
        r, want = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert judge_quality(frame(spark, ["a"]).limit(0)).count() == 0


def test_unusual_documents_are_rejected_and_ordinary_ones_stay(spark):
    pick = random.Random(6)
    prose = lambda: " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9))) for _ in range(pick.randint(60, 200)))
    rows = [prose() for _ in range(300)] + [prose().replace(" ", " $$$ ") for _ in range(30)] + [prose().upper() for _ in range(30)]
    verdicts = [r.kept for r in judge_quality(frame(spark, rows)).orderBy("doc_id").collect()]
    assert all(verdicts[:300]) and not any(verdicts[300:])


def plain_distances(x):
    """The robust distances of one group's rows, by numpy."""
    floor = np.eye(5)
    floor[3, 4] = floor[4, 3] = TOGETHER
    at = lambda values, share: np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]
    far = lambda m, c: np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m)
    fit = lambda rows: (rows.mean(axis=0), np.cov(rows.T, bias=True) + floor)

    def nearer(m, c, steps=2):
        for _ in range(steps):
            d = far(m, c)
            m, c = fit(x[d <= at(d, 0.75) * (1 + 1e-12)])
        return m, c

    middle, spread = at(x, 0.5), (at(x, 0.75) - at(x, 0.25)) / 1.349
    tried = [nearer(middle, np.diag(spread ** 2) + floor), nearer(middle, floor), nearer(*fit(x))]
    d = far(*nearer(*min(tried, key=lambda e: round(np.log(np.linalg.det(e[1])) / 2, 9)), steps=1))
    return d / max(1, at(d, 0.5) / 4.351)


def test_distances_match_a_plain_estimate(spark):
    pick = random.Random(9)
    word = lambda: "".join(pick.choice("abcdefgHIJ#") for _ in range(pick.randint(1, 12)))
    made = [" ".join(word() for _ in range(pick.randint(5, 60))) + "\nline" * pick.choice([0, 0, 0, 1, 2, 30]) for _ in range(180)]
    stats = text_statistics(frame(spark, made)).orderBy("doc_id")
    want = plain_distances(np.array([list(r) for r in stats.select(*transformed()).collect()]))
    got = [r.distance for r in outlier_distances(stats).orderBy("doc_id").collect()]
    assert np.allclose(got, want, rtol=1e-6)


def test_the_size_of_a_source_never_decides_about_all_of_it(spark):
    pick = random.Random(8)

    def prose(longest, capitals):
        word = lambda: "".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, longest)))
        return " ".join(word().upper() if pick.random() < capitals else word() for _ in range(90))

    # Small sources write unlike the large one; each holds one document unlike its others.
    rows = [("large", prose(9, 0)) for _ in range(300)]
    sizes = [1, 2, 9, 48, 49, 50, 51]
    for n in sizes:
        rows += [(f"small {n}", prose(14, 0.5)) for _ in range(n)] + [(f"small {n}", "$$$ " * 40 + prose(3, 0))] * (n > 8)
    docs = spark.createDataFrame([(i, t, "en", s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {r.source: r.n for r in judge_quality(docs).where("kept").join(docs, "doc_id").groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert [kept[f"small {n}"] for n in sizes] == sizes and kept["large"] >= 298


@pytest.mark.parametrize("varied", [False, True])
def test_repetition_alone_is_rejected_beyond_a_line_said_twice(spark, varied):
    pick = random.Random(7)

    def prose(n):
        longest, signs, capitals = (pick.randint(4, 14), pick.random() / 4, pick.random() / 2) if varied else (9, 0, 0)
        word = lambda: "".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, longest)))
        return " ".join("$" if (x := pick.random()) < signs else word().upper() if x < signs + capitals else word() for _ in range(n))

    heading = "the same heading once more\n"
    ordinary = [prose(pick.randint(60, 200)) for _ in range(400)] + [heading + prose(90) + "\n" + heading for _ in range(5)]
    passage = prose(55)
    repeated = [prose(150) + "\nmenu line" * 40, prose(300) + "\nmenu" * 20, f"{prose(116)} {passage} {passage}"]
    got = judge_quality(frame(spark, ordinary + repeated)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in got) and sum(r.kept for r in got[:405]) >= 400 and all(r.kept for r in got[400:405])
    assert [r.kept for r in got[405:]] == [False] * 3
