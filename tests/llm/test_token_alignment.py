"""Aligned tokens of two tokenizers, against both libraries used directly and a plain walk over the offsets."""

import os
from collections import Counter

import pytest

from fieldaudit.llm import alignment

TEXTS = ["The old mill by the river", "The old mill by the river", None, "", " \n\t two  blanks ", "naïve café, 12345 日本語 🙂",
         "<|endoftext|> and </s> are plain text", "the blank's mark ▁ is spelled otherwise", "don't stop\r\n\r\nnow", "x" * 5000 + " the " * 3000]


@pytest.fixture(scope="module")
def definitions():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def by_hand(texts, definitions):
    """(tokens, tokens, groups as text, links as id pairs) of each text."""
    import sentencepiece
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_str(definitions[0]), sentencepiece.SentencePieceProcessor(model_proto=definitions[1])
    first.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        pieces = [[bytes(alphabet[c] for c in first.id_to_token(i)) for i in a],
                  [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]]
        if not text or {b"".join(p) for p in pieces} != {(" " + text).encode()}:
            yield 0, 0, "", []
            continue
        owner = [[i for i, p in enumerate(side) for _ in p] for side in pieces]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(*owner)))]
        groups, done = [], [0, 0]
        for at in range(1, len(owner[0]) + 1):
            if at == len(owner[0]) or (owner[0][at] != owner[0][at - 1] and owner[1][at] != owner[1][at - 1]):
                ends = [o[at - 1] + 1 for o in owner]
                groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), done, ends)))
                done = ends
        yield len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("block_pairs", [alignment.BLOCK_PAIRS, 5])
def test_alignment_equals_a_walk_over_the_bytes(spark, tmp_path, monkeypatch, definitions, block_pairs):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block_pairs)
    docs = spark.createDataFrame([(i if i else None, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, block int")
    alignment.align(docs, *definitions).write.parquet(f"{tmp_path}/aligned")
    rows = alignment.count_links(spark.read.parquet(f"{tmp_path}/aligned")).collect()
    want = [*by_hand(TEXTS, definitions)]
    held = Counter(p for _, _, _, links in want for p in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    found = {r["doc_id"] or 0: (r["n_first"], r["n_second"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in rows}
    assert len(rows) == len(TEXTS)
    assert found == {i: (a, b, g, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))
                     for i, (a, b, g, links) in enumerate(want)}
    assert {r["n_groups"] == len([g for g in r["groups"].split(";") if g]) for r in rows} == {True}
    assert found[7] == found[3] == (0, 0, "", 0, 0, 0)


def test_alignment_of_an_empty_table(spark, tmp_path, definitions):
    docs = spark.createDataFrame([], "doc_id string, text string")
    alignment.align(docs, *definitions).write.parquet(f"{tmp_path}/aligned")
    assert alignment.count_links(spark.read.parquet(f"{tmp_path}/aligned")).count() == 0
