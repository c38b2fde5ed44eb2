"""Toxicity scores: the grammar on single clauses, and learning on texts made up for the tests."""

import random

import numpy as np

from fieldaudit.llm import toxicity


def weight(text, stems=None):
    return sum(toxicity.Grammar(stems or {}).clauses(text)[0].values())


def test_clauses_are_weighed_by_their_context():
    # These insults and threats are made up for the test.
    assert weight("the mill is old") == weight("") == weight(None) == 0
    assert weight("you idiot") > weight("idiot") > weight("Jo said idiot") > weight("Jo never said idiot")
    assert weight("you are not an idiot") < weight("you are an idiot")
    assert weight("never mind. You idiot") == weight("you idiot")
    assert weight("I will hurt you") == weight("you I will hurt") > weight("I will not hurt you") > weight("I will hurt my back")
    assert weight("what a grumblefish", {"grumb": 2.0}) == 2.0
    assert weight("grumblefish grumpy", {"grumb": 2.0, "grumblef": 3.0}) == 3.0


def test_transducers_compose_to_the_product_of_their_factors():
    table = toxicity.compose()
    for kinds in ([toxicity.TARGET, toxicity.NEGATION, toxicity.INSULT], [toxicity.REPORT, toxicity.END, toxicity.THREAT, toxicity.INSULT]):
        state, each = 0, [0] * len(toxicity.GRAMMAR)
        for kind in kinds:
            state, factor = table[state][kind]
            steps = [t.step(s, kind) for t, s in zip(toxicity.GRAMMAR, each)]
            each = [s for s, _ in steps]
            assert factor == np.prod([f for _, f in steps])


def test_new_insults_are_learnt(spark):
    rng = random.Random(2)
    plain = [f"{a}{b}en" for a in ("mi", "ro", "ta", "lu") for b in ("ll", "st", "nd", "rk", "pp")]
    def text(toxic):
        words = rng.choices(plain, k=rng.randint(5, 60))
        return " ".join(words + [f"krolz{rng.choice(plain)}"] * toxic) + "."
    docs = spark.createDataFrame([(i, text(i % 5 == 0), "x") for i in range(600)], "doc_id long, text string, score string")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic")
    rows = toxicity.score_documents(docs, labels).where("doc_id >= 400").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in rows]) > 0.98
    assert all("krolz" in r["worst_clause"] for r in rows if r["doc_id"] % 5 == 0)


def test_odd_rows(spark):
    # The insult is made up for the test.
    rows = [(1, None), (2, ""), (3, "you idiot " * 30_000), (None, "idiot"), (4, "fine"), (4, "fine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(4, 0), (4, None), (9, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = toxicity.score_documents(docs, known).collect()
        scores = {r["doc_id"]: r["score"] for r in found}
        assert len(found) == len(rows) and scores[1] == scores[2] == scores[4] < scores[None] < scores[3] <= 1
        assert abs(scores[None] - 0.5) < 1e-9
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0
