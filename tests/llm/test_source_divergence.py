"""Distances between the word use of sources, against plain counting of every term for every pair."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fieldaudit.llm import divergence


def by_hand(rows, least):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    out = set()
    for lang, found in in_docs.items():
        kept = [w for w, n in found.items() if n >= least]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        rates = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for w in kept}
        far = lambda a, b: (a - b) ** 2 // (a + b)
        p, q = {s: rates(c) for s, c in sources.items()}, rates(sum(sources.values(), Counter()))
        for s, count in sources.items():
            parts = {"pair": [(-sum(far(p[s][w], p[o][w]) for w in kept), o.encode()) for o in sources if o != s],
                     "term": sorted((-far(p[s][w], q[w]), w.encode()) for w in kept if count[w] and p[s][w] > q[w])[:10]}
            out |= {(lang, s, part, item.decode(), -value, n) for part, found in parts.items() for n, (value, item) in enumerate(sorted(found), 1)}
    return out


@pytest.mark.parametrize("slice_terms", [divergence.SLICE_TERMS, 3])
def test_distances_equal_plain_counting(spark, monkeypatch, slice_terms):
    monkeypatch.setattr(divergence.source_distances, "__defaults__", (slice_terms,))
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    rng = random.Random(5)
    words = ["mill", "Mill", "río", "ÉTÉ", "été", "a_b", "日本", "x1y", *(f"{a}{b}" for a in "abcdefg" for b in "xyz")]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "fr"]), rng.choice(["s1", "s2", "s3", "é", "z"])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "en", None), ("few words", "la", "a"), ("", "la", "b"), (None, None, None)] + rows[:5]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "text string, lang string, source string, term string")
    found = [tuple(r) for r in divergence.audit(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(rows, 10)
    assert ("la", "a", "pair", "b", 0, 1) in found
    assert divergence.audit(docs.limit(0)).count() == 0


def test_rates_are_exact_for_huge_counts(spark):
    n, total, terms = 10**15 + 7, 3 * 10**16 + 1, 12_345_678
    row = spark.sql(f"select {n}L as n, {total}L as total, {terms}L as terms")
    assert row.select(divergence.rate(row.n, row.total, row.terms)).first()[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)
