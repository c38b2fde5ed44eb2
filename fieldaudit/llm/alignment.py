"""Alignment of the tokens that two tokenizers cut from the same text.

Both tokenizers spell a blank and the text, byte for byte. An as-of merge finds
for every token start of one side the token of the other side that covers it.
Both directions together give every pair of overlapping tokens, and byte
offsets at which tokens of both sides end cut a text into groups. How many
documents hold a pair of ids tells which translation of an id is the usual one.

Counts are taken per block of documents before anything is shuffled. A common
pair is one row per block, and every block gets back the counts of its own pairs.

A null or empty text, and one that a side spells otherwise (as a text that holds
the blank's own mark), has no tokens. Repeated rows count each, rows without a
``doc_id`` stay, other columns are ignored, and an empty table stays empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.hashing import slices

#: Id pairs of single documents that a block of documents holds before the next one starts.
BLOCK_PAIRS = 1_000_000
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of an id; a pair is the first id, shifted by them, plus the second.
ID_BITS = 20

ALIGNED = ("block long, n_first long, n_second long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")

_LOADED: dict[tuple[str, bytes], "TokenizerPair"] = {}


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for every byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer, with the bytes that each id spells."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        definition, alphabet = Tokenizer.from_str(byte_level), byte_alphabet()
        special = {i for i, t in definition.get_added_tokens_decoder().items() if t.special}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in definition.get_vocab().items() if i not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.spelled = [self._piece(self.second.id_to_piece(i)) for i in range(self.second.piece_size())]
        self.first_bytes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        self.first_bytes[list(ranks.values())] = [len(t) for t in ranks]
        self.second_bytes = np.array([len(p) for p in self.spelled], np.int64)
        a, b = range(len(self.first_bytes)), range(len(self.spelled))
        self.names = [f"{i}{end}" for ids, end in ((a, ","), (a, "|"), (b, ","), (b, ";")) for i in ids]

    @staticmethod
    def _piece(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    @staticmethod
    def of(byte_level: str, pieces: bytes) -> "TokenizerPair":
        """The pair, loaded once per worker."""
        if (byte_level, pieces) not in _LOADED:
            _LOADED.clear()
            _LOADED[byte_level, pieces] = TokenizerPair(byte_level, pieces)
        return _LOADED[byte_level, pieces]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides, or none where a side does not spell the text."""
        if text:
            first, second = self.first.encode_to_numpy(" " + text), self.second.encode(text, num_threads=1)
            want = b" " + text.encode()
            if b"".join(map(self.spelled.__getitem__, second)) == want and self.first.decode_bytes(first) == want:
                return first.astype(np.int64), np.array(second, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


def overlaps(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    """Places ``first`` and ``second`` of all tokens that overlap, each pair once.

    Both sides hold ``doc``, ``start`` (bytes, rising over all documents) and
    their place, and their tokens leave no gap.
    """
    covering = pd.merge_asof(first, second, on="start", by="doc")
    covered = pd.merge_asof(second, first, on="start", by="doc")
    # where both start together, the first merge has the pair already
    both_start = np.zeros(int(first["start"].max()) + 2 if len(first) else 1, bool)
    both_start[first["start"]] = True
    covered = covered[~both_start[np.minimum(covered["start"], len(both_start) - 1)]]
    return pd.concat([covering, covered])[["first", "second"]]


def _spelled_groups(pair: TokenizerPair, ids: tuple, ends: tuple, docs: tuple, n: int) -> tuple[list[str], np.ndarray]:
    """Each document's groups as ``a1,a2|b1;a3|b2``, and their number."""
    closes = [np.zeros(max(map(lambda e: e[-1] if len(e) else 0, ends)) + 1, bool) for _ in ends]
    for mark, end in zip(closes, ends):
        mark[end] = True
    last = [closes[1][ends[0]], closes[0][ends[1]]]
    group = [np.cumsum(x) - x for x in last]
    begins = [np.append(0, np.flatnonzero(x) + 1) for x in last]
    place = [np.arange(len(ids[0])) + begins[1][group[0]], np.arange(len(ids[1])) + begins[0][group[1] + 1]]
    a, b = len(pair.first_bytes), len(pair.spelled)
    names = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    names[place[0]] = ids[0] + a * last[0]
    names[place[1]] = ids[1] + 2 * a + b * last[1]
    edges = np.cumsum(np.bincount(docs[0], minlength=n) + np.bincount(docs[1], minlength=n)).tolist()
    texts = ["".join(map(pair.names.__getitem__, names[x:y].tolist()))[:-1] for x, y in zip([0, *edges], edges)]
    return texts, np.bincount(docs[0][last[0]], minlength=n)


def _lists(values: np.ndarray, doc: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def align_texts(pair: TokenizerPair, texts: list[str | None]) -> list[pa.Array]:
    """Per text: tokens of both sides, groups, links, the groups' ids, and its id pairs with their number."""
    n = len(texts)
    encoded = [pair.encode(t) for t in texts]
    ids = [np.concatenate([e[side] for e in encoded]) for side in (0, 1)]
    docs = [np.repeat(np.arange(n), [len(e[side]) for e in encoded]) for side in (0, 1)]
    size = (pair.first_bytes[ids[0]], pair.second_bytes[ids[1]])
    ends = [np.cumsum(s) for s in size]
    tokens = [pd.DataFrame({"doc": docs[i], "start": ends[i] - size[i], name: np.arange(len(ids[i]))})
              for i, name in enumerate(("first", "second"))]
    links = overlaps(*tokens)
    a, b = links["first"].to_numpy(np.int64), links["second"].to_numpy(np.int64)
    linked, times = np.unique((docs[0][a] << (2 * ID_BITS)) | (ids[0][a] << ID_BITS) | ids[1][b], return_counts=True)
    doc = linked >> (2 * ID_BITS)
    groups, n_groups = _spelled_groups(pair, ids, ends, docs, n)
    counts = [np.bincount(d, minlength=n) for d in docs] + [n_groups, np.bincount(docs[0][a], minlength=n)]
    return [*(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()),
            _lists(linked & ((1 << 2 * ID_BITS) - 1), doc, n, pa.int64()), _lists(times, doc, n, pa.int32())]


def align(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Align the tokens of every whole text; ``byte_level`` is a JSON definition, ``pieces`` a piece model.

    One row per row of ``docs``: ``doc_id``, the ``block`` it is counted in,
    the numbers of tokens, groups and links, ``groups`` (the ids of each group)
    and the distinct id ``pairs`` with how many ``times`` each is linked.
    """
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held = TokenizerPair.of(byte_level, pieces), 0
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            made = align_texts(pair, batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), pa.array(np.full(batch.num_rows, block)), *made]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names])
            held += len(made[-1].flatten())
            if held > BLOCK_PAIRS:
                block, held = block + 1, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def pair_counts(block_pairs: DataFrame) -> DataFrame:
    """``pair``, the documents that hold it (``n_docs``), and whether no other pair of its first id has more."""
    counts = block_pairs.groupBy("pair").agg(F.sum("n").alias("n_docs")).withColumn("first", F.shiftright("pair", ID_BITS))
    most = counts.groupBy("first").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "first").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("usual"))


def count_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, links to the usual partner of their first id, and ``count_sum``, over all links.

    ``aligned`` is a written table of :func:`align`: it is read twice.
    """
    block_pairs = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    counted = block_pairs.join(pair_counts(block_pairs), "pair").select(F.col("block").alias("of_block"), "pair", "n_docs", "usual")
    kept = [f for f in aligned.schema if f.name not in ("block", "pairs", "times", "n_best", "count_sum")]

    def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        docs, counts = docs.combine_chunks(), counts.sort_by("pair")
        pairs, times = (docs[c].combine_chunks() for c in ("pairs", "times"))
        doc = np.repeat(np.arange(len(docs)), pairs.value_lengths().to_numpy(zero_copy_only=False))
        at = np.searchsorted(counts["pair"].to_numpy(), pairs.flatten().to_numpy())
        times, sums = times.flatten().to_numpy().astype(np.int64), []
        for column in ("usual", "n_docs"):
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, doc, times * counts[column].to_numpy().astype(np.int64)[at])
            sums.append(pa.array(total))
        return pa.table([*(docs[f.name] for f in kept), *sums], [*(f.name for f in kept), "n_best", "count_sum"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long, count_sum long"])
    return aligned.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(look_up, schema)
