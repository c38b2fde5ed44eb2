"""Byte-pair encoding and decoding with a public vocabulary.

Long texts are cut into pieces that are encoded in parallel. A cut may fall
inside a word, so at each join a window around it is encoded again and grows
until it gives the same tokens as the left piece at its start and as the right
piece at its end. Texts are then joined pair by pair like a tree, and the
tokens equal those of the whole text.

A null or empty text has no tokens, and no tokens decode to an empty text.
Rows are encoded one by one, so repeated rows repeat and an empty table stays
empty. Other columns are kept; the result column replaces one of its name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as ST

#: Characters of a piece; only longer texts are cut.
PIECE_CHARS = 1 << 16
#: Words whose tokens a Python worker remembers (about 250 bytes each).
REMEMBERED_WORDS = 150_000
#: Tokens in a row that both encodings must share at either end of a window.
AGREEING_TOKENS = 4

_LOADED: dict[str, "Vocabulary"] = {}


class Vocabulary:
    """A tokenizer file with a memory of the words it has met."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        self.pieces = [self.tokenizer.id_to_token(i) for i in range(size)]
        self.words: dict[str, bytes] = {"": b""}

    @staticmethod
    def of(definition: str) -> "Vocabulary":
        """The vocabulary, loaded once per worker."""
        if definition not in _LOADED:
            _LOADED.clear()
            _LOADED[definition] = Vocabulary(definition)
        return _LOADED[definition]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers.

        Tokens never cross white space in this kind of vocabulary, so each
        word is encoded once and looked up afterwards.
        """
        split = [(t or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        met = set().union(*split) if split else set()
        new = [w for w in met if w not in self.words]
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words = {"": b""} | {w: self.words[w] for w in met if w in self.words}
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            for w, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.words[w] = np.array(e.ids, np.int32).tobytes()
        find = self.words.__getitem__
        return [b"".join(map(find, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.pieces.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def spans(self, text: str, at: int = 0) -> list[tuple[int, int, int]]:
        """Tokens of ``text`` as (id, start, end), shifted by ``at`` characters."""
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, a + at, b + at) for i, (a, b) in zip(e.ids, e.offsets)]


def join_encodings(vocabulary: Vocabulary, text: str, left: list, right: list, cut: int) -> list:
    """Join the tokens of ``text`` before and after ``cut``.

    ``left`` and ``right`` hold (id, start, end) with positions in ``text``. The
    window between a left and a right token is encoded anew; where several of
    its tokens in a row equal those of a side, that side is right from there on.
    """
    if not left or not right:
        return left or right
    width = 64
    while True:
        i = max((k for k, t in enumerate(left) if t[1] <= cut - width), default=0)
        j = min((k for k, t in enumerate(right) if t[2] >= cut + width), default=len(right) - 1)
        start, end = left[i][1], right[j][2]
        window = vocabulary.spans(text[start:end], start)
        head = (0, 0) if i == 0 else _meeting(left[i:], window)
        tail = (0, 0) if j == len(right) - 1 else _meeting(right[j::-1], window[::-1])
        if head and tail and head[1] <= len(window) - tail[1]:
            return left[:i + head[0]] + window[head[1]:len(window) - tail[1]] + right[j + 1 - tail[0]:]
        width *= 2


def _meeting(side: list, window: list) -> tuple[int, int] | None:
    """The first places in ``side`` and ``window`` from which they share tokens in a row."""
    at = {t: k for k, t in enumerate(side)}
    for p in range(len(window) - AGREEING_TOKENS + 1):
        k = at.get(window[p])
        if k is not None and side[k:k + AGREEING_TOKENS] == window[p:p + AGREEING_TOKENS]:
            return k, p
    return None


def encode_by_pieces(vocabulary: Vocabulary, pieces: list[str], encoded: list[list]) -> list:
    """Join encoded pieces of one text pair by pair until one is left."""
    text = "".join(pieces)
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    parts = list(zip(encoded, ends))
    while len(parts) > 1:
        joined = [(join_encodings(vocabulary, text, a, b, cut), end)
                  for (a, cut), (b, end) in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(joined) * 2:]
    return parts[0][0] if parts else []


def _list_array(packed: list[bytes]) -> pa.Array:
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.Array.from_buffers(
        pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))]))


def _with_column(schema: ST.StructType, name: str, kind: ST.DataType) -> ST.StructType:
    return ST.StructType([*(f for f in schema.fields if f.name != name), ST.StructField(name, kind)])


def _mapped(df: DataFrame, source: str, target: str, kind: ST.DataType, convert) -> DataFrame:
    """Replace or add ``target`` by ``convert`` of the Arrow column ``source``, some rows at a time."""
    schema = _with_column(df.schema, target, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                made = convert(batch.column(batch.schema.get_field_index(source)))
                kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != target]
                yield pa.RecordBatch.from_arrays([*(c for _, c in kept), made], [*(n for n, _ in kept), target])

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids",
           piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Add ``ids``, the token ids of every whole text; ``definition`` is the tokenizer's JSON."""
    short = docs.where(F.coalesce(F.length(text), F.lit(0)) <= piece_chars)
    done = _mapped(short, text, ids, ST.ArrayType(ST.IntegerType()),
                   lambda c: _list_array(Vocabulary.of(definition).encode(c.to_pylist())))
    return done.unionByName(_encode_long(docs.where(F.length(text) > piece_chars), definition, text, ids, piece_chars))


def _encode_long(docs: DataFrame, definition: str, text: str, ids: str, piece_chars: int) -> DataFrame:
    """Encode long texts: pieces in parallel, then the joins, one text per group."""
    schema = _with_column(docs.schema, ids, ST.ArrayType(ST.IntegerType()))
    rest = [c for c in docs.columns if c not in (text, ids)]
    starts = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / piece_chars).cast("int"))
    pieces = docs.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row", F.struct(F.lit(0).alias("_"), *rest).alias("_rest"), F.posexplode(F.transform(
            starts, lambda i: F.substr(F.col(text), i * piece_chars + 1, F.lit(piece_chars)))).alias("_n", "_piece"))
    spans = ST.ArrayType(ST.ArrayType(ST.IntegerType()))
    encoded = _mapped(pieces.repartition("_row", "_n"), "_piece", "_spans", spans, lambda c: pa.array(
        [Vocabulary.of(definition).spans(p) for p in c.to_pylist()], pa.list_(pa.list_(pa.int32()))))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("_n")
        parts, at, spans = table["_piece"].to_pylist(), 0, []
        for piece, found in zip(parts, table["_spans"].to_pylist()):
            spans.append([(i, a + at, b + at) for i, a, b in found])
            at += len(piece)
        tokens = encode_by_pieces(Vocabulary.of(definition), parts, spans)
        row = table["_rest"].slice(0, 1).combine_chunks()
        row = row.chunk(0) if isinstance(row, pa.ChunkedArray) else row
        made = {text: pa.array(["".join(parts)]), ids: pa.array([[t[0] for t in tokens]], pa.list_(pa.int32()))}
        return pa.table({f.name: made[f.name] if f.name in made else row.field(f.name) for f in schema})

    return encoded.groupBy("_row").applyInArrow(join, schema)


def decode(tokens: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, the decoded token ids, special tokens included."""
    def convert(column: pa.Array) -> pa.Array:
        vocabulary, flat = Vocabulary.of(definition), column.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array([vocabulary.decode(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends)], pa.string())

    return _mapped(tokens, ids, text, ST.StringType(), convert)
