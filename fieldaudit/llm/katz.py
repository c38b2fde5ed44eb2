"""Katz back-off language model over word sequences, learnt from and applied to whole tables.

A word seen ``r`` times after the words before it gets a Good-Turing discounted
share; the mass that discounts free is spread over unseen words in proportion
to their probability after one word less, with a weight per context that makes
every distribution sum to one. Below all contexts stand single-word
frequencies, where one unknown word has a share too.

Every word and sequence has an entry of its own, keyed by a 64-bit hash. The
entries lie in tables, packed by bucket, and texts meet them there. Only
entries that make up more than one ``SHARE``-th of all tokens are sent to every task
besides, so that no bucket fills with one key.

Tokens are words (A-Z lower-cased, cut at ASCII white space) and one end per
text, so a null or empty text has one token. Rows that share a ``doc_id`` are
scored together as one document, and so are those without one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.hashing import hashed_words, mix, packed_by_bucket, slices
from fieldaudit.runtime import materialize, run_dir

#: Words of the longest counted sequence.
ORDER = 3
#: Counts up to this are discounted.
DISCOUNTED = 5
#: Entries with at least this part of all tokens are known to every task; there are at most so many per order.
SHARE = 1 << 14

_END, _START = np.uint64(0x454E44), np.uint64(0x5354415254)
_STEP, _WEIGHT = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD1B54A32D192ED03)
_ENTRY, _REQUEST, _REPLY, _TEXTS = range(4)
_TYPES = [f"types{k}" for k in range(1, DISCOUNTED + 2)]
_ROW = "bucket int, kind int, slice long, x binary, y binary"
_TABLE = "bucket int, x binary, y binary, often binary"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the text of each."""
    h, doc = hashed_words(texts)
    at = np.searchsorted(doc, np.arange(len(texts)), "right")
    return np.insert(h, at, _END), np.insert(doc, at, np.arange(len(texts)))


def longer(context: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Key of a sequence, from those of all but its last and all but its first word."""
    return mix(context * _STEP + rest)


def starts(order: int) -> np.ndarray:
    """Keys of the contexts before a text's first word, one per length."""
    keys = [np.array([_START])]
    for _ in range(2, order):
        keys.append(longer(keys[-1], keys[-1]))
    return np.concatenate(keys)


def sequences(h: np.ndarray, doc: np.ndarray, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per token the keys of the sequences of 1, 2, ... words that it ends, and of the contexts of 1, 2, ... words before it."""
    first = np.diff(doc, prepend=-1) != 0
    ends, before = [h], []
    for start in starts(order)[:order - 1]:
        before.append(np.where(first, start, np.roll(ends[-1], 1)))
        ends.append(longer(before[-1], ends[-1]))
    return ends, before


def weight_key(context: np.ndarray) -> np.ndarray:
    """Key of a context's back-off weight."""
    return mix(context ^ _WEIGHT)


class Entries:
    """Values by key, for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key has an entry, and its value, else 0."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros((len(keys), *self.values.shape[1:]))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return hit, np.where(hit.reshape(-1, *[1] * (self.values.ndim - 1)), self.values[at], 0)

    def plus(self, keys: np.ndarray, values: np.ndarray) -> Entries:
        return Entries(np.concatenate([self.keys, keys]), np.concatenate([self.values, values]))


def _packed(keys: np.ndarray, bucket_by: np.ndarray, values: np.ndarray, n_buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    for b, (x, y) in packed_by_bucket((bucket_by % np.uint64(n_buckets)).astype(np.int64), [keys, values], n_buckets):
        yield b, x, y


def _batch(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names)


def _joined(values: list[pa.Scalar], kind: type, width: int = 1) -> np.ndarray:
    parts = [np.frombuffer(v.as_buffer(), kind) for v in values]
    flat = np.concatenate(parts) if parts else np.zeros(0, kind)
    return flat.reshape(-1, width) if width > 1 else flat


def _by_kind(batches: Iterator[pa.RecordBatch]) -> dict[int, list[tuple]]:
    """Slice, ``x`` and ``y`` of the rows of each kind."""
    out: dict[int, list[tuple]] = {k: [] for k in (_ENTRY, _REQUEST, _REPLY, _TEXTS)}
    for batch in batches:
        for kind, *row in zip(batch.column("kind").to_pylist(), batch.column("slice").to_pylist(), batch.column("x"), batch.column("y")):
            out[kind].append(tuple(row))
    return out


def _often(keys: np.ndarray, values: np.ndarray) -> bytes:
    return np.stack([keys, values.view(np.uint64)], 1).tobytes()


def _table(keys: np.ndarray, values: np.ndarray, common: np.ndarray, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Entries packed by bucket, and the common ones once more by themselves."""
    rows = [(*r, None) for r in _packed(keys, keys, values, n_buckets)]
    if common.any():
        rows.append((0, b"", b"", _often(keys[common], values[common])))
    yield from _batch(rows, _TABLE)


def _as_rows(table: DataFrame) -> DataFrame:
    return table.where("often is null").select("bucket", F.lit(_ENTRY).alias("kind"), F.lit(0).cast("long").alias("slice"), "x", "y")


def _common(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    both = _joined([v for v in table.where("often is not null").select("often").toArrow()["often"]], np.uint64, 2)
    return both[:, 0].copy(), both[:, 1].copy().view(np.float64)


def count_words(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Training words with their counts, packed by bucket, and the sums of both."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            word, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            yield from _batch([(b, _ENTRY, 0, x, y) for b, x, y in _packed(word, word, n.astype(np.uint32), n_buckets)], _ROW)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _by_kind(batches)[_ENTRY]
        word, at = np.unique(_joined([r[1] for r in rows], np.uint64), return_inverse=True)
        n = np.bincount(at, _joined([r[2] for r in rows], np.uint32), len(word))
        if len(word):
            yield from _batch([(word.tobytes(), n.tobytes(), int(n.sum()), len(word))], "x binary, y binary, tokens long, types long")

    train = docs.where("not held_out").select("text")
    return train.mapInArrow(scatter, _ROW).repartitionById(n_buckets, "bucket") \
                .mapInArrow(gather, "x binary, y binary, tokens long, types long")


def word_entries(words: DataFrame, tokens: int, types: int, n_buckets: int) -> DataFrame:
    """Log-probability of every training word by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                n = np.frombuffer(y.as_buffer())
                yield from _table(np.frombuffer(x.as_buffer(), np.uint64), np.log10((n + 1) / (tokens + types + 1)), n * SHARE >= tokens, n_buckets)

    return words.select("x", "y").mapInArrow(run, _TABLE)


def count_sequences(docs: DataFrame, shorter: DataFrame, known, order: int, n_buckets: int) -> DataFrame:
    """Training sequences of ``order`` words, packed by context.

    ``x`` has context and sequence, ``y`` the count and the last word's
    probability after one word less. Common contexts are spread over all buckets.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ends, before = sequences(*_tokens(batch.column("text")), order)
            key, at, n = np.unique(ends[-1], return_index=True, return_counts=True)
            context, rest = before[-1][at], ends[-2][at]
            place = np.where(known.value.find(rest)[0], key, rest)
            yield from _batch([(b, _REQUEST, 0, x, y) for b, x, y in _packed(
                np.stack([context, rest], 1), place, n.astype(np.uint32), n_buckets)], _ROW)

    schema = "bucket int, common int, x binary, y binary, " + ", ".join(f"{t} long" for t in _TYPES)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _by_kind(batches)
        both = _joined([r[1] for r in rows[_REQUEST]], np.uint64, 2)
        key, first, at = np.unique(longer(both[:, 0], both[:, 1]), return_index=True, return_inverse=True)
        n = np.bincount(at, _joined([r[2] for r in rows[_REQUEST]], np.uint32), len(key))
        context, rest = both[first].T
        table = Entries(_joined([r[1] for r in rows[_ENTRY]], np.uint64), _joined([r[2] for r in rows[_ENTRY]], np.float64))
        everywhere, p = known.value.find(rest)
        y = np.stack([n, 10 ** np.where(everywhere, p, table.find(rest)[1])], 1)
        common = known.value.find(context)[0]
        x, place = np.stack([context, key], 1), np.where(common, key, context)
        types = [int((n == k).sum()) for k in range(1, DISCOUNTED + 2)]
        for c in (0, 1):
            part = common == c
            yield from _batch([(b, c, *r, *[0] * len(types)) for b, *r in _packed(x[part], place[part], y[part], n_buckets)], schema)
        yield from _batch([(0, 0, b"", b"", *types)], schema)

    train = docs.where("not held_out").select("text")
    return train.mapInArrow(scatter, _ROW).union(_as_rows(shorter)).repartitionById(n_buckets, "bucket").mapInArrow(gather, schema)


def discounts(types: list[int]) -> np.ndarray:
    """Good-Turing discount of every count, from how many sequences have it; the last is for all higher counts."""
    out = np.ones(DISCOUNTED + 2)
    common = (DISCOUNTED + 1) * types[-1] / max(types[0], 1)
    for k in range(1, DISCOUNTED + 1):
        good = (k + 1) * types[k] / max(k * types[k - 1], 1)
        d = (good - common) / (1 - common) if common < 1 else 0
        out[k] = d if 0 < d < 1 else 1 - 0.5 / k
    return out


def shares(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per context the factor of discounted counts and the back-off weight, from the sums of counts, discounted counts and shorter probabilities."""
    n, kept, lower = sums.T
    scale = np.minimum(1, n / (n + 1) / (kept / n))
    return scale / n, (1 - kept / n * scale) / np.maximum(1 - lower, 1e-12)


def sequence_entries(counts: DataFrame, discount: np.ndarray, tokens: int, n_buckets: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Log-probabilities of sequences and back-off weights of contexts; those of common contexts come as keys and values."""
    def sums(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        kept = y[:, 0] * discount[np.minimum(y[:, 0], DISCOUNTED + 1).astype(int)]
        context, at = np.unique(x[:, 0], return_inverse=True)
        return kept, context, at, np.stack([np.bincount(at, v, len(context)) for v in (y[:, 0], kept, y[:, 1])], 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, context, _, total = sums(_joined([*batch.column("x")], np.uint64, 2), _joined([*batch.column("y")], np.float64, 2))
            yield pa.RecordBatch.from_arrays([pa.array(context.view(np.int64)), *map(pa.array, total.T.copy())], ["context", "n", "kept", "lower"])

    total = counts.where("common = 1").select("x", "y").mapInArrow(partial, "context long, n double, kept double, lower double") \
                  .groupBy("context").agg(*(F.sum(c).alias(c) for c in ("n", "kept", "lower"))).toArrow()
    wide = total["context"].to_numpy().view(np.uint64)
    factor, weight = shares(np.stack([total[c].to_numpy() for c in ("n", "kept", "lower")], 1))
    spread = counts.sparkSession.sparkContext.broadcast(Entries(wide, factor))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, list[tuple]] = {0: [], 1: []}
        for batch in batches:
            for c, *row in zip(batch.column("common").to_pylist(), batch.column("x"), batch.column("y")):
                rows[c].append(tuple(row))
        for c, part in rows.items():
            x, y = _joined([r[0] for r in part], np.uint64, 2), _joined([r[1] for r in part], np.float64, 2)
            if len(x):
                kept, context, at, total = sums(x, y)
                factor, weight = (spread.value.find(context)[1], None) if c else shares(total)
                yield from _table(x[:, 1], np.log10(kept * factor[at]), y[:, 0] * SHARE >= tokens, n_buckets)
                if not c:
                    yield from _table(weight_key(context), np.log10(weight), np.zeros(len(context), bool), n_buckets)

    table = counts.select("bucket", "common", "x", "y").repartitionById(n_buckets, "bucket").mapInArrow(gather, _TABLE)
    return table, weight_key(wide), np.log10(weight)


class Model:
    """Tables of entries, one per order, and the entries that every task knows."""

    def __init__(self, docs: DataFrame, path: str, n_buckets: int, order: int = ORDER) -> None:
        spark = docs.sparkSession
        words = materialize(count_words(docs, n_buckets), f"{path}/counts/order=1")
        self.tokens, self.types = map(int, words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types"))).first())
        self.order, self.unknown = order, -np.log10(self.tokens + self.types + 1)
        self.tables = [materialize(word_entries(words, self.tokens, self.types, n_buckets), f"{path}/entries/order=1")]
        start = starts(order)
        self.known = Entries(start, np.zeros(len(start))).plus(*_common(self.tables[0]))
        for k in range(2, order + 1):
            counts = materialize(count_sequences(docs, self.tables[-1], spark.sparkContext.broadcast(self.known), k, n_buckets), f"{path}/counts/order={k}")
            types = [int(n or 0) for n in counts.agg(*(F.sum(t) for t in _TYPES)).first()]
            table, keys, weights = sequence_entries(counts, discounts(types), self.tokens, n_buckets)
            self.tables.append(materialize(table, f"{path}/entries/order={k}"))
            self.known = self.known.plus(keys, weights).plus(*_common(self.tables[-1]))


def requests(ends: list[np.ndarray], before: list[np.ndarray]) -> list[np.ndarray]:
    """Keys that decide a token's probability: the longest sequence, its context's weight, the next shorter one, down to the word."""
    out = [ends[-1]]
    for context, end in zip(before[::-1], ends[-2::-1]):
        out += [weight_key(context), end]
    return out


def back_off(hit: np.ndarray, value: np.ndarray, unknown: float) -> np.ndarray:
    """Log-probabilities from the answers to ``requests``, one row per request."""
    p = np.where(hit[-1], value[-1], unknown)
    for k in range(len(hit) - 3, -1, -2):
        p = np.where(hit[k], value[k], value[k + 1] + p)
    return p


def score_texts(docs: DataFrame, model: Model, n_buckets: int) -> DataFrame:
    """Per document: tokens, known tokens, plain score and model score.

    Keys meet their entries in a bucket, and the answers return to their slice
    of documents. A training text needs only sums over its longest sequences
    and its words, as all of them have entries; a held-out text needs an answer per token.
    """
    order, unknown, width = model.order, model.unknown, 2 * model.order - 1
    known = docs.sparkSession.sparkContext.broadcast(model.known)

    def answer(cell: np.ndarray, value: np.ndarray) -> tuple[bytes, bytes]:
        cell, at = np.unique(cell, return_inverse=True)
        return cell.tobytes(), np.bincount(at, value, len(cell)).tobytes()

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(slices(batches, "text")):
            own, size = (TaskContext.get().partitionId() << 32) + i, batch.num_rows
            h, doc = _tokens(batch.column("text"))
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            single = held[doc]
            place = np.where(single, size + np.cumsum(single) - 1, doc)
            cells = size + int(single.sum())
            keys, to = [], []
            for k, key in enumerate(requests(*sequences(h, doc, order))):
                use = slice(None) if k in (0, width - 1) else single
                keys.append(key[use])
                to.append((place[use] + k * cells).astype(np.uint32))
            key, cell = np.concatenate(keys), np.concatenate(to)
            hit, value = known.value.find(key)
            about = np.bincount(doc, minlength=size) * 2 + held
            rows = [(own % n_buckets, _TEXTS, own, batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes(), about.astype(np.int64).tobytes()),
                    (own % n_buckets, _REPLY, own, *answer(cell[hit], value[hit]))]
            rows += [(b, _REQUEST, own, x, y) for b, x, y in _packed(key[~hit], key[~hit], cell[~hit], n_buckets)]
            yield from _batch(rows, _ROW)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _by_kind(batches)
        table = Entries(_joined([r[1] for r in rows[_ENTRY]], np.uint64), _joined([r[2] for r in rows[_ENTRY]], np.float64))
        for kind in (_TEXTS, _REPLY):
            yield from _batch([(0, kind, own, x.as_py(), y.as_py()) for own, x, y in rows[kind]], _ROW)
        for own, x, y in rows[_REQUEST]:
            hit, value = table.find(np.frombuffer(x.as_buffer(), np.uint64))
            yield from _batch([(0, _REPLY, own, *answer(np.frombuffer(y.as_buffer(), np.uint32)[hit], value[hit]))], _ROW)

    names = ["doc_id", "score", "n_tokens", "n_known", "base_score"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, replies = _by_kind(batches), {}
        for own, x, y in rows[_REPLY]:
            replies.setdefault(own, []).append((x, y))
        for own, x, y in rows[_TEXTS]:
            ids, about = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
            n, held, size = about >> 1, (about & 1).astype(bool), len(ids)
            doc = np.repeat(np.flatnonzero(held), n[held])
            hit, value = np.zeros(width * (size + len(doc)), bool), np.zeros(width * (size + len(doc)))
            for cell, v in replies.get(own, []):
                cell = np.frombuffer(cell.as_buffer(), np.uint32)
                hit[cell] = True
                value[cell] += np.frombuffer(v.as_buffer())
            hit, value = hit.reshape(width, -1), value.reshape(width, -1)
            of = lambda v: np.bincount(doc, v, size)
            alone = np.where(hit[-1, size:], value[-1, size:], unknown)
            yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, (
                np.where(held, of(back_off(hit[:, size:], value[:, size:], unknown)), value[0, :size]), n.astype(float),
                np.where(held, of(hit[-1, size:]), n).astype(float), np.where(held, of(alone), value[-1, :size])))], names)

    rows = docs.select("doc_id", "held_out", "text").mapInArrow(scatter, _ROW)
    for table in model.tables:
        rows = rows.union(_as_rows(table))
    rows = rows.repartitionById(n_buckets, "bucket").mapInArrow(gather, _ROW).repartition(n_buckets, "slice") \
               .mapInArrow(add, "doc_id long, score double, n_tokens double, n_known double, base_score double")
    return rows.groupBy("doc_id").agg(*(F.sum(n).alias(n) for n in names[1:]))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all.

    Gives ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (single-word frequencies) and
    ``score``, all scores as log10 of the text's probability.
    """
    spark = docs.sparkSession
    none = F.lit(-(1 << 63))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), none).alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = Model(docs, run_dir(spark, "katz"), n_buckets)
    scores = score_texts(docs, model, n_buckets)
    return scores.join(docs.groupBy("doc_id").agg(F.max("held_out").alias("held_out")), "doc_id").select(
        F.nullif("doc_id", none).alias("doc_id"), "held_out", F.round("n_tokens").cast("long").alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
