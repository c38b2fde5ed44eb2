"""Exact substring deduplication: remove every byte inside a long string that also occurs elsewhere.

Each window of ``length`` bytes picks, by its content alone, one anchor: the
half-length string in it with the smallest hash. Equal windows pick equal
anchors, so only anchors are counted over the corpus, about one per hundred
bytes. Around anchors that occur twice or more, every window is compared by
hash, which gives the removed runs to the byte. The texts around one anchor
meet in one task; those around a very common anchor stay where they are, and
only the hashes of their windows meet, spread over all tasks.

Texts are read as UTF-8 bytes and windows never cross texts. A null text is
empty. Rows that share a ``doc_id`` must hold equal texts; each counts as an
occurrence. A row without a ``doc_id`` counts too, but stays whole. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.hashing import _BYTES, SLICE_BYTES, _power_table, mix, packed_by_bucket, slices
from fieldaudit.runtime import materialize, run_dir

LENGTH = 400
#: Occurrences of one anchor that a task compares, copies included; of more common anchors only window hashes meet.
TOGETHER = 1 << 14

_REQUEST, _REPLY, _CONTEXTS = range(3)
_SEVERAL = np.uint32(0xFFFFFFFF)
_ROW = "bucket int, kind int, slice long, x binary, y binary"


def _sums(data: np.ndarray) -> np.ndarray:
    up, _ = _power_table(len(data) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)])])


def _hashes(sums: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    _, down = _power_table(len(sums))
    return mix((sums[start + length] - sums[start]) * down[start])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins and the last ends."""
    flat = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, text, first and last window start (within the text) of every anchor, and its distance to the first."""
    half = length // 2
    n = len(data) - half + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    gram = _hashes(_sums(data), np.arange(n), half)
    least = (gram & ~np.uint64((1 << 28) - 1)) | np.arange(n, dtype=np.uint64)
    width, span = 1, length - half + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    at = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    doc = np.searchsorted(offsets, np.arange(len(at)), "right") - 1
    inside = np.flatnonzero(np.arange(len(at)) + length <= offsets[doc + 1])
    at, doc = at[inside], doc[inside]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])])) if len(at) else none
    last = np.append(new[1:], len(at)) - 1 if len(at) else none
    return gram[at[new]].view(np.int64), doc[new], inside[new] - offsets[doc[new]], inside[last] - offsets[doc[new]], \
        at[new] - inside[new]


def _all_anchors(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            anchor, doc, first, last, ahead = anchors(*_bytes(batch.column("text")), length)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), batch.column("doc_id").take(pa.array(doc)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(ahead.astype(np.int32))],
                                             ["anchor", "doc_id", "first", "last", "ahead"])

    return docs.mapInArrow(run, "anchor long, doc_id long, first int, last int, ahead int")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Contexts without their copies, cut between anchors, and all contexts that have copies.

    Rows come sorted by anchor and digest, so copies are neighbours.
    """
    last = held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rows = new if last is None else pa.concat_tables([last, new])
        if not new.num_rows:
            continue
        key = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("anchor", "digest")])
        copy = np.concatenate([[False], (key[:, 1:] == key[:, :-1]).all(0)])
        either = copy | np.append(copy[1:], False)
        fresh = rows.filter(pa.array(~copy)).slice(0 if last is None else 1)
        held = fresh if held is None else pa.concat_tables([held, fresh])
        last, done = rows.slice(rows.num_rows - 1), held.slice(0, 0)
        if held["context"].nbytes > SLICE_BYTES:
            edges = np.flatnonzero(np.diff(held["anchor"].to_numpy())) + 1
            if len(edges):
                done, held = held.slice(0, edges[-1]), held.slice(edges[-1])
        yield done, rows.filter(pa.array(either))
    if held is not None:
        yield held, held.slice(0, 0)


def _repeated_runs(length: int):
    """Runs of bytes covered by windows that occur twice or more among the given contexts."""
    names = ["doc_id", "begin", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for distinct, copied in _whole_groups(batches):
            if copied.num_rows:
                size = pc.binary_length(copied["context"]).to_numpy()
                first = copied["first"].to_numpy()
                yield pa.RecordBatch.from_arrays([copied["doc_id"].combine_chunks(), pa.array(first), pa.array((first + size).astype(np.int32))], names)
            if distinct.num_rows:
                yield compare(distinct)

    def compare(table: pa.Table) -> pa.RecordBatch:
        data, offsets = _bytes(table["context"].combine_chunks())
        size = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(size)), size)
        start = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        # Windows are compared with those of their own anchor only.
        h = _hashes(_sums(data), offsets[row] + start, length) ^ mix(table["anchor"].to_numpy().view(np.uint64))[row]
        order = np.argsort(h)
        same = np.zeros(len(h), bool)
        equal = h[order[1:]] == h[order[:-1]]
        same[order[1:]] |= equal
        same[order[:-1]] |= equal
        row, start = row[same], start[same]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)]) if len(row) else np.zeros(0, bool)
        begin = np.flatnonzero(new)
        stop = np.append(begin[1:], len(row))[:len(begin)] - 1
        first = table["first"].to_numpy()[row[begin]]
        return pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks().take(pa.array(row[begin])), pa.array((first + start[begin]).astype(np.int32)),
                                          pa.array((first + start[stop] + length).astype(np.int32))], names)

    return run


def spread_windows(contexts: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Hashes of all windows of ``contexts``, each once per slice, packed by bucket; and what is known within the slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(slices(batches, "context")):
            own = (TaskContext.get().partitionId() << 32) + i
            coded = batch.column("context").dictionary_encode()
            which = coded.indices.to_numpy()
            data, offsets = _bytes(coded.dictionary)
            size = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(size)), size)
            start = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            h, cell, at = np.unique(_hashes(_sums(data), offsets[row] + start, length), return_index=True, return_inverse=True)
            several = np.bincount(at, np.bincount(which)[row]) > 1
            about = np.stack([batch.column("doc_id").to_numpy(), batch.column("first").to_numpy(), which, size[which]], 1).astype(np.int64)
            rows = [(own % n_buckets, _CONTEXTS, own, about.tobytes(), np.packbits(several[at]).tobytes())]
            rows += [(b, _REQUEST, own, *c) for b, c in packed_by_bucket(
                (h % np.uint64(n_buckets)).astype(np.int64), [h, np.where(several, _SEVERAL, cell.astype(np.uint32))], n_buckets)]
            yield _rows(rows)

    return contexts.select("doc_id", "first", "context").mapInArrow(run, _ROW)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["bucket", "kind", "slice", "x", "y"])


def _spread_runs(contexts: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Runs of repeated bytes in the contexts of very common anchors."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "kind", "slice", "x", "y"))):
                if row[1] == _REQUEST:
                    asked.append((row[2], np.frombuffer(row[3], np.uint64), np.frombuffer(row[4], np.uint32)))
                else:
                    yield _rows([row])
        if asked:
            _, at = np.unique(np.concatenate([h for _, h, _ in asked]), return_inverse=True)
            cell = np.concatenate([c for _, _, c in asked])
            again = (np.bincount(at, np.where(cell == _SEVERAL, 2, 1)) > 1)[at] & (cell != _SEVERAL)
            edge = 0
            for own, h, c in asked:
                yield _rows([(0, _REPLY, own, c[again[edge:edge + len(h)]].tobytes(), b"")])
                edge += len(h)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, cells = {}, {}
        for batch in batches:
            for kind, own, x, y in zip(*(batch.column(c).to_pylist() for c in ("kind", "slice", "x", "y"))):
                if kind == _CONTEXTS:
                    about[own] = (np.frombuffer(x, np.int64).reshape(-1, 4), np.frombuffer(y, np.uint8))
                else:
                    cells.setdefault(own, []).append(np.frombuffer(x, np.uint32))
        for own, (rows, bits) in about.items():
            doc, first, which, size = rows.T
            sizes = np.zeros(which.max() + 1, np.int64)
            sizes[which] = size
            edges = np.concatenate([[0], np.cumsum(sizes)])
            repeated = np.unpackbits(bits, count=edges[-1]).astype(bool)
            repeated[np.concatenate(cells.get(own, [np.zeros(0, np.uint32)]))] = True
            runs = []
            for a, b in zip(edges, edges[1:]):
                turns = np.flatnonzero(np.diff(np.concatenate([[False], repeated[a:b], [False]]).astype(np.int8)))
                runs.append(turns.reshape(-1, 2) + [0, length - 1])
            n = np.array([len(r) for r in runs])[which]
            if n.sum():
                found = np.concatenate([runs[w] for w in which]) + np.repeat(first, n)[:, None]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(doc, n)), *(pa.array(c.astype(np.int32)) for c in found.T)], ["doc_id", "begin", "end"])

    return spread_windows(contexts, length, n_buckets).repartitionById(n_buckets, "bucket").mapInArrow(meet, _ROW) \
        .repartition(n_buckets, "slice").mapInArrow(mark, "doc_id long, begin int, end int")


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``runs``, the byte ranges to remove, of every text that has any."""
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = materialize(_all_anchors(docs, length), f"{out}/anchors")
    often = materialize(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{out}/often")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                text = text.encode()
                rows += [(p["anchor"], doc, p["first"], p["ahead"], text[p["first"]:p["last"] + length]) for p in places]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "doc_id", "first", "ahead", "context"])

    def around(chosen: DataFrame) -> DataFrame:
        places = found.join(chosen, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last", "ahead")).alias("places"))
        return docs.join(places, "doc_id").mapInArrow(cut, "anchor long, doc_id long, first int, ahead int, context binary")

    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = around(often.where(F.col("n") <= TOGETHER)).withColumn("digest", F.xxhash64("context", "ahead")) \
        .repartition(n_buckets, "anchor").sortWithinPartitions("anchor", "digest").mapInArrow(_repeated_runs(length), "doc_id long, begin int, end int")
    common = often.where(F.col("n") > TOGETHER)
    if not common.isEmpty():
        runs = runs.union(_spread_runs(materialize(around(common), f"{out}/common"), length, n_buckets))
    return runs.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                text, at, kept, spans = (text or "").encode(), 0, [], 0
                for r in runs or []:
                    if r["begin"] > at or not spans:
                        kept.append(text[at:r["begin"]])
                        spans += 1
                    at = max(at, r["end"])
                kept = b"".join([*kept, text[at:]])
                rows.append((kept, len(text), len(text) - len(kept), spans))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64())))],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(find_repeats(docs, length), "doc_id", "left").mapInArrow(
        apply, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
