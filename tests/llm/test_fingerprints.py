"""Fingerprints and their components against plain versions, over made-up texts and fingerprints."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from ticketflow.llm import fingerprints as P


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The smallest id that links of up to three differing bits reach, for {id: fingerprint}."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(sorted(prints), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            x, y = sorted((top(i), top(j)))
            root[y] = x
    return {i: top(i) for i in prints}


def test_every_three_bits_are_outside_a_mask():
    for bits in combinations(range(64), 3):
        changed = sum(1 << b for b in bits)
        assert any(not m & changed for m in P.MASKS)
    for finer in P.FINER:
        assert all(64 - m.bit_count() <= 16 for m in finer)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6)))
    made = [None, "", " \t\n", "a", "A", "a b", "A  b", "x " * 900, "İ i", "one\x0btwo\x0cthree four"]
    for _ in range(30):
        base = [word() for _ in range(pick.choice((5, 40, 200)))]
        for _ in range(pick.choice((1, 3, 9))):
            copy = list(base)
            copy[pick.randrange(len(copy))] = word()
            made.append(" ".join(copy))
    return dict(enumerate(made, start=3))


def test_documents_equal_a_full_comparison(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, print string, root int")
    prints = {i: plain_print(t) for i, t in texts.items()}
    want = plain_components(prints)
    assert 20 < len(set(want.values())) < len(set(prints.values()))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in P.similar_prints(docs).collect()} == {
        i: (f"{p:016x}", want[i]) for i, p in prints.items()}


@pytest.mark.parametrize("large", [P.LARGE, 4])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, large):
    monkeypatch.setattr(P, "LARGE", large)
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(100)}
    for centre in list(prints)[:6]:
        for _ in range(60):
            prints.add(centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 7))))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    found = P.components(P.print_links(spark.createDataFrame([(p,) for p in signed], "print long"))).collect()
    roots = {r.id: r.root for r in found}
    want = plain_components(signed)
    assert len(set(want.values())) > 120
    assert {p: roots.get(p, p) for p in signed} == want


def test_buckets_stay_whole_when_a_join_becomes_a_broadcast(spark):
    """Planned as a merge join, as for large tables, and found to be small at run time. Partitions stay apart, as large ones do."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    pick = random.Random(8)
    centres = [pick.getrandbits(64) for _ in range(20)]
    made = centres + [c ^ sum(1 << b for b in pick.sample(range(64), 3)) for c in centres for _ in range(40)]
    prints = {p - (1 << 64) if p >> 63 else p: p for p in made}
    rows = spark.createDataFrame([(p,) for p in prints], "print long").repartition(8)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links = [(r.a, r.b) for r in P.print_links(rows).collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    found = {r.id: r.root for r in P.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {p: found.get(p, p) for p in prints} == plain_components(prints)


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (7, "a"), (7, "b c d"), (None, "q w e r t z")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in P.similar_prints(docs).collect()), key=str)
    assert got == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert P.similar_prints(docs.limit(0)).count() == 0
