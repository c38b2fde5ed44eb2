"""Operators on document tables, on small texts made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldaudit.llm import bpe, decontamination, jaccard, katz, pii, quality, repeats, rules

SCHEMA = "doc_id long, text string, n_words string, row string, spans string, token_ids string, set_id string, n string"
PROSE = "The old mill by the river was sold in spring and its new owners opened a small bakery there"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, a very long text, repeated rows and columns named like the operators' own."""
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, PROSE), (1, PROSE), (2, PROSE + " today"), (3, None), (4, ""), (5, " \n\t"), (6, long), (7, "one"), (None, "no number here but text")]
    return spark.createDataFrame([(i, t, "a", "b", "c", "d", "e", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def noisy_copies(seed, n=60):
    rng = random.Random(seed)
    texts = [[rng.choice("abcdefghij") + rng.choice("xyz") for _ in range(rng.randint(0, 60))] for _ in range(n // 3)]
    for _ in range(n - len(texts)):
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            if copy:
                copy[rng.randrange(len(copy))] = "changed"
        texts.append(copy)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("seed,words,percent", [(1, 4, 85), (2, 5, 80), (3, 1, 60)])
def test_near_duplicates_equal_all_pairs(spark, seed, words, percent):
    texts = noisy_copies(seed)
    grams = [{tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if (w := t.split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(grams):
            for j, b in enumerate(grams):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = jaccard.link_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), words, percent)
    assert by_id(found, "n_shingles", "component_id") == {i: (len(g), r) for i, (g, r) in enumerate(zip(grams, root))}


def test_near_duplicates_odd_rows(spark, odd):
    kept = jaccard.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 3, 4, 5, 6, 7, None])
    assert jaccard.link_documents(odd.limit(0)).count() == 0


@pytest.mark.parametrize("seed,together", [(1, None), (2, None), (1, 2), (2, 5)])
def test_repeats_equal_all_windows(spark, monkeypatch, seed, together):
    monkeypatch.setattr(repeats, "TOGETHER", together or repeats.TOGETHER)
    length, rng = 24, random.Random(seed)
    passages = ["".join(rng.choice("abé ") for _ in range(rng.randint(10, 60))) for _ in range(12)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.3 else rng.choice("xyz") for _ in range(rng.randint(0, 30))) for _ in range(40)]
    data = [t.encode() for t in texts]
    often = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    want = {}
    for n, b in enumerate(data):
        gone = {k for i in range(len(b) - length + 1) if often[b[i:i + length]] > 1 for k in range(i, i + length)}
        want[n] = (bytes(x for k, x in enumerate(b) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone))
    found = repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), length)
    assert {k: (bytes(v[0]), *v[1:]) for k, v in by_id(found, "kept", "n_removed", "n_spans").items()} == want


def test_windows_around_one_passage_spread_over_tasks(spark):
    rng = random.Random(3)
    edge = lambda: bytes(rng.choices(b"abcdefgh", k=100))
    contexts = spark.createDataFrame([(i, 0, edge() + b"common passage" + edge()) for i in range(300)], "doc_id long, first int, context binary")
    rows = repeats.spread_windows(contexts, 40, 8).where("kind = 0").selectExpr("bucket", "length(x) as size").groupBy("bucket").sum("size").collect()
    sizes = [r[1] for r in rows]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_repeats_odd_rows(odd):
    found = repeats.remove_repeats(odd, 40)
    assert found.count() == odd.count()
    rows = by_id(found, "n_bytes", "n_removed")
    assert rows[1] == (len(PROSE), len(PROSE)) and rows[3] == rows[4] == (0, 0)
    assert repeats.remove_repeats(odd.limit(0)).count() == 0


def test_tokens_of_cut_texts_equal_whole(spark, odd, definition):
    whole = bpe.Vocabulary(definition).tokenizer
    text = "Überall unbelievably loooooong" * 40 + " the end, isn't it? 12345 " * 30
    docs = odd.unionByName(odd.limit(1).selectExpr("99L as doc_id", f'"{text}" as text', *odd.columns[2:]))
    found = bpe.encode(docs, definition, piece_chars=50).where("doc_id <> 6")
    for r in bpe.decode(found, definition).collect():
        ids = whole.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["decoded"] == whole.decode(ids, skip_special_tokens=False)
    assert bpe.encode(odd, definition).count() == odd.count()
    assert bpe.encode(odd.limit(0), definition).count() == 0


def test_personal_data_is_found_and_redacted(spark):
    # Addresses and numbers are made up for the test.
    text = "Mail jo@example.org or jo(at)example(dot)org, host 10.0.0.7, not 999.1.1.1; card 4111 1111 1111 1111, call +1 (555) 010-2030."
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", "z"), (None, "nothing", None)], "doc_id long, text string, certain string")
    clean = by_id(pii.redact(docs), "text", "certain")
    assert clean[2] == (None, "y") and clean[3] == ("", "z") and clean[None] == ("nothing", None)
    assert "jo@example.org" not in clean[1][0] and "4111" not in clean[1][0] and "010-2030" not in clean[1][0]
    assert "[IP], not 999.1.1.1" in clean[1][0]
    assert pii.redact(docs.limit(0)).count() == 0


def test_personal_data_does_not_depend_on_how_common_a_form_is(spark):
    # Addresses and numbers are made up for the test.
    private = ["555-123-4567", "jo(at)example(dot)org", "jo @ example.org", "4111.1111.1111.1111"]
    fine = ["4111 1111 1111 1112", "look @ this . It"]
    for common in (*private, *fine, "jo@example.org"):
        texts = [f"Say {t} today" for t in [*private, *fine, *[common] * 200]]
        docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        clean = by_id(pii.redact(docs), "text")
        assert [clean[i][0] == t for i, t in enumerate(texts[:6])] == [False] * 4 + [True] * 2
        assert clean[0][0] == "Say [PHONE] today" and clean[1][0] == clean[2][0] == "Say [EMAIL] today"


def test_benchmark_hits(spark, odd):
    items = spark.createDataFrame([(1, "New owners opened: a small BAKERY there"), (2, None), (3, "mill by the sea")], "item_id long, text string")
    rows = by_id(decontamination.find_hits(odd, items), "n_words", "n_hit", "items")
    assert rows[1] == (len(PROSE.split()), 7, ["1"]) and rows[3] == (0, 0, []) and rows[7] == (1, 0, [])
    left = decontamination.remove_contaminated(odd, items)
    assert left.columns == odd.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter([3, 4, 5, 6, 7, None])
    assert decontamination.remove_contaminated(odd, items.limit(0)).count() == odd.count()


def test_rule_measurements_and_policies(spark, odd):
    text = "a b c d e f a b c d e\nsame line\n\nsame line\n#$ |"
    docs = spark.createDataFrame([(1, text), (2, PROSE), (3, None)], "doc_id long, text string")
    ledger = rules.build_ledger(docs)
    rows = by_id(ledger, "n_words", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert rows == {1: (17, 3, 1, 10), 2: (19, 0, 0, 0), 3: (0, 0, 0, 0)}
    assert by_id(rules.apply_policy(ledger), "kept") == {1: (False,), 2: (True,), 3: (False,)}
    short = {r["rule"]: (r["n_rejected"], r["n_only_this"]) for r in rules.ablation(ledger).collect()}
    assert short["too_short"] == (1, 1)
    kept = rules.keep_good(odd)
    assert kept.columns == odd.columns and {r["n_words"] for r in kept.collect()} == {"a"}
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 1, 2, 6])


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_sums_to_one(spark, tmp_path, order):
    texts = ["the cat sat on the mat", "the dog sat on the cat", "a cat and a dog", "the mat", None, ""]
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    model, entries = katz.Model(docs, f"{tmp_path}/model", 4, order), katz.Entries(np.zeros(0, np.uint64), np.zeros(0))
    for table in model.tables:
        for r in table.where("often is null").collect():
            entries = entries.plus(np.frombuffer(r["x"], np.uint64), np.frombuffer(r["y"]))
    h, doc = katz._tokens(__import__("pyarrow").array(texts))
    _, before = katz.sequences(h, doc, order)
    every = np.append(np.unique(h), np.uint64(99))
    for contexts in np.unique(np.stack(before, 1), axis=0):
        ends = [every]
        for k, context in enumerate(contexts):
            ends.append(katz.longer(np.full(len(every), context), ends[-1]))
        asked = katz.requests(ends, [np.full(len(every), c) for c in contexts])
        hit, value = (np.array(v) for v in zip(*(entries.find(a) for a in asked)))
        everywhere, common = (np.array(v) for v in zip(*(model.known.find(a) for a in asked)))
        total = (10 ** katz.back_off(hit | everywhere, np.where(everywhere, common, value), model.unknown)).sum()
        assert total == pytest.approx(1, abs=1e-9)


def test_language_model_keeps_pairs_of_all_words(spark):
    n, some = 150_000, range(0, 150_000, 100)
    rows = [(0, " ".join(f"a{i} b{i}" for i in range(n)))] + [(1 + i, f"a{i} b{i}") for i in some] + [(n + 1 + i, f"a{i} b{i + 1}") for i in some]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = by_id(katz.score_documents(docs, docs["doc_id"] > 0), "score")
    assert all(scores[1 + i] > scores[n + 1 + i] for i in some)


def test_language_model_uses_two_words_before(spark):
    texts = ["a b c", "x b d"] * 10 + ["a b c", "a b d"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    scores = by_id(katz.score_documents(docs, docs["doc_id"] >= 20), "score")
    assert scores[20][0] > scores[21][0] + 0.1


def test_language_model_odd_rows(odd):
    rows = by_id(katz.score_documents(odd, odd["doc_id"] == 2), "held_out", "n_tokens", "n_known")
    assert rows[3] == rows[4] == rows[5] == (False, 1, 1)
    assert rows[2] == (True, 21, 20) and None in rows
    assert katz.score_documents(odd.limit(0), odd["doc_id"] == 2).count() == 0


def test_quality_is_learnt(spark, odd):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(PROSE.split()) for _ in range(40))
    bad = lambda: " ".join(rng.choice(["buy", "now", "free", "$$$", "click", "win"]) for _ in range(40))
    docs = spark.createDataFrame([(i, good() if i % 2 else bad()) for i in range(300)], "doc_id long, text string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    scores = by_id(quality.score_documents(docs, labels), "score")
    held = [(s > 0.5) == bool(i % 2) for i, (s,) in scores.items() if i >= 200]
    assert np.mean(held) > 0.95
    scores = quality.score_documents(odd, labels.limit(0))
    assert {r["score"] for r in scores.collect()} == {0.5} and scores.count() == odd.count()


def test_parities_pass_all_linked_sets_and_few_others():
    rng = np.random.default_rng(5)
    texts, sizes = [], []
    for n in (12, 300, 5000):
        base = [f"w{i}" for i in rng.integers(0, 10**6, n)]
        for changed in (0, n // 50, n // 3):
            words = base.copy()
            for i in rng.choice(n, changed, replace=False):
                words[i] = f"x{rng.integers(10**6)}"
            texts.append(" ".join(words))
    value, doc = jaccard.shingle_sets(pa.array(texts), 1)
    bits = jaccard.parities(value, doc, len(texts))
    sets = [set(value[doc == i].tolist()) for i in range(len(texts))]
    for a in range(0, len(texts), 3):
        for b in (a + 1, a + 2):
            width = min(len(bits[a]), len(bits[b]))
            differ = jaccard.folded([bits[a]], width) ^ jaccard.folded([bits[b]], width)
            passed = jaccard.may_differ(differ, len(sets[a]), len(sets[b]), 80)[0]
            assert passed == (100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))


def test_texts_under_one_doc_id_are_each_compared(spark):
    words = [f"word{i}" for i in range(60)]
    near = words[:-1] + ["other"]
    far = [f"far{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (1, " ".join(far)), (2, " ".join(near)), (3, " ".join(far[:-1] + ["last"]))]
    found = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (2, 1), (3, 1)}
