"""Near-duplicate join: every pair of documents whose word n-grams overlap enough.

N-grams are hashed into groups. As two linked sets differ in few n-grams, they
agree in at least one whole group when there are more groups than differences,
so documents meet where a group's content is equal. Documents that met are
points, one coordinate per group count, in an R-tree: the sum of the smaller
coordinates bounds the overlap of two points, and of two boxes of points. A
short row of parities then bounds how far two sets differ. Hardly more than the
real links pass it, and only for those are the n-grams themselves compared.

Equal sets are one point, whatever the number of copies. A document with fewer
words than an n-gram has its whole word sequence as its only one; a null or
blank text has none and is linked with nothing. An empty table gives an empty
result. Repeated rows are linked like copies. Rows without a ``doc_id`` are
linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.hashing import hashed_words, mix, packed_by_bucket, slices
from fieldaudit.runtime import materialize, run_dir

#: Coordinates of a point.
COORDINATES = 32
#: Leaders to which the sets of one key are compared before all others.
LEADERS = 4
#: Points in a leaf of the R-tree.
LEAF = 64


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes, sorted within each text, and the place of their text."""
    h, doc = hashed_words(texts)
    counts = np.bincount(doc, minlength=len(texts))
    padded = np.concatenate([h, np.zeros(words, np.uint64)])
    owner = np.concatenate([doc, np.full(words, -1)])
    value = np.zeros(len(h), np.uint64)
    for k in range(words):
        same = owner[k:k + len(h)] == doc
        value = value * np.uint64(0xD6E8FEB86659FD93) + np.where(same, padded[k:k + len(h)], np.uint64(0)) + np.uint64(k)
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]])[doc]
    place = np.arange(len(h)) - begins
    full = place <= np.maximum(counts[doc] - words, 0)
    value, doc = mix(value[full]), doc[full]
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[new], doc[new]


def _digests(value: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(n, np.uint64)
    np.add.at(total, doc, mix(value + np.uint64(0x51ED27)))
    return mix(total).view(np.int64)


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower limits of the size bands, and the number of groups of each.

    Partners of a set lie in its own band or a neighbouring one. A band has more
    groups than the most n-grams in which a set of it and a partner as large or
    larger can differ, and some to spare for groups that are empty in both.
    """
    limits = [1, 2]
    while limits[-1] <= largest:
        limits.append(max(limits[-1] + 1, 100 * (limits[-1] - 1) // percent + 1))
    top = np.array(limits[1:]) - 1
    differ = (100 - percent) * (top + 100 * top // percent) // (100 + percent)
    return np.array(limits[:-1]), differ + 2 + differ // 16


def signatures(value: np.ndarray, doc: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that two linked sets share at least once, and the text of each key."""
    sizes = np.bincount(doc, minlength=n)
    limits, groups = size_bands(int(sizes.max(initial=1)), percent)
    band = np.searchsorted(limits, sizes, "right") - 1
    keys, owners = [], []
    for shift in (0, 1):
        b = band - shift
        use = (sizes > 0) & (b >= 0)
        m = np.where(use, groups[np.maximum(b, 0)], 0)
        at = np.concatenate([[0], np.cumsum(m)])
        mine = use[doc]
        slot = at[doc[mine]] + (value[mine] % np.maximum(m[doc[mine]], 1).astype(np.uint64)).astype(np.int64)
        content, filled = np.zeros(at[-1], np.uint64), np.zeros(at[-1], bool)
        np.add.at(content, slot, mix(value[mine] ^ np.uint64(0xA0761D64)))
        filled[slot] = True
        owner = np.repeat(np.arange(n), m)
        spare = 1 + (m - 2) // 17
        empty = np.bincount(owner[~filled], minlength=n)
        emit = filled | (empty > spare)[owner]
        group = np.arange(at[-1]) - at[owner]
        key = mix(content + mix((group * 4096 + np.maximum(b, 0)[owner]).astype(np.uint64)))
        keys.append(key[emit])
        owners.append(owner[emit])
    return np.concatenate(keys), np.concatenate(owners)


def parities(value: np.ndarray, doc: np.ndarray, n: int) -> list[bytes]:
    """Per text, bits that say whether an odd number of its n-grams falls on them.

    At least as many n-grams differ between two sets as bits do. Larger sets
    have more bits, so that few differences hide each other.
    """
    width = 1 << np.maximum(9, np.ceil(np.log2(2 * np.maximum(np.bincount(doc, minlength=n), 1)))).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(width)])
    odd = np.bincount(at[doc] + (value & (width[doc] - 1).astype(np.uint64)).astype(np.int64), minlength=at[-1]) & 1
    packed, at = np.packbits(odd.astype(np.uint8)), at // 8
    return [packed[a:b].tobytes() for a, b in zip(at, at[1:])]


def folded(bits: list[bytes], width: int) -> np.ndarray:
    """Parities brought down to ``width`` bytes, one row each."""
    sizes, out = np.array([len(b) for b in bits]), np.zeros((len(bits), width // 8), np.uint64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = np.frombuffer(b"".join(bits[i] for i in at), np.uint64)
        out[at] = np.bitwise_xor.reduce(rows.reshape(len(at), size // width, width // 8), 1)
    return out


def _set_ids(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, the size of its set, ``set_id``, equal for equal sets, and the set's count vector and parities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, doc = shingle_sets(batch.column("text"), words)
            n = np.bincount(doc, minlength=batch.num_rows)
            ids = pa.array(_digests(value, doc, batch.num_rows), mask=(n == 0) | batch.column("doc_id").is_null().to_numpy(zero_copy_only=False))
            counts = np.zeros((batch.num_rows, COORDINATES), np.int32)
            np.add.at(counts, (doc, (value >> np.uint64(40)).astype(np.int64) % COORDINATES), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), ids, pa.array([c.tobytes() for c in counts], pa.binary()),
                 pa.array(parities(value, doc, batch.num_rows), pa.binary())], ["doc_id", "n_shingles", "set_id", "point", "bits"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, point binary, bits binary")


def _grams(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id`` and the n-grams of the ``wanted`` sets, read from one document each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, doc = shingle_sets(batch.column("text"), words)
            edges = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            # another text may have the same doc_id
            own = pa.array(_digests(value, doc, batch.num_rows) == batch.column("set_id").to_numpy())
            grams = pa.array([value[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("set_id").filter(own), grams.filter(own)], ["set_id", "grams"])

    return docs.join(wanted, "doc_id").select("set_id", "text").mapInArrow(run, "set_id long, grams binary")


def _meetings(docs: DataFrame, words: int, percent: int, n_buckets: int) -> DataFrame:
    """``key``, ``set_id`` and the key's ``leaders``, for keys of several sets.

    A leader is the key's first set in one of several random orders. Most near
    copies link with one of them, which leaves few pairs for the tree.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, doc = shingle_sets(batch.column("text"), words)
            ids = _digests(value, doc, batch.num_rows)
            _, one = np.unique(ids, return_index=True)
            alone = np.zeros(batch.num_rows, bool)
            alone[one] = True
            value, doc = value[alone[doc]], doc[alone[doc]]
            key, owner = signatures(value, doc, batch.num_rows, percent)
            out = [(b, *c) for b, c in packed_by_bucket((key % np.uint64(n_buckets)).astype(np.int64), [key, ids[owner]], n_buckets)]
            if out:
                b, k, s = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(b, pa.int32()), pa.array(k, pa.binary()), pa.array(s, pa.binary())], ["bucket", "keys", "sets"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets = [], []
        for batch in batches:
            keys += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("keys")]
            sets += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("sets")]
        if not keys:
            return
        key, own = np.concatenate(keys), np.concatenate(sets)
        del keys, sets
        order = np.lexsort((own, key))
        key, own = key[order], own[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        key, own = key[new], own[new]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        several = np.repeat(size > 1, size)
        leaders = np.zeros((len(key), LEADERS), np.int64)
        for k in range(LEADERS):
            shuffled = np.lexsort((mix(own.view(np.uint64) ^ np.uint64(k)), key))
            leaders[:, k] = np.repeat(own[shuffled[first]], size)
        table = pa.table({"key": key[several], "set_id": own[several], "leaders": pa.FixedSizeListArray.from_arrays(
            leaders[several].ravel(), LEADERS).cast(pa.list_(pa.int64()))})
        yield from table.to_batches(max_chunksize=100_000)

    packed = docs.mapInArrow(scatter, "bucket int, keys binary, sets binary")
    return packed.repartitionById(n_buckets, "bucket").mapInArrow(gather, "key long, set_id long, leaders array<long>")


def _points(ids: DataFrame, met: DataFrame) -> DataFrame:
    """One row per set that met another: its smallest document, size, count vector and parities."""
    return ids.join(met.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in ("n_shingles", "point", "bits")))


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed coordinate minima leave room for a link between points or boxes."""
    return (100 + percent) * np.minimum(a, b).sum(-1) >= percent * (size_a + size_b)


def may_differ(bits: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether linked sets of these sizes can differ in as many n-grams as their parities, given xor-ed, do."""
    return (100 + percent) * np.bitwise_count(bits).sum(-1, dtype=np.int64) <= (100 - percent) * (size_a + size_b)


def tree_join(points: np.ndarray, label: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points that may link and differ in ``label``, found through boxes of near points."""
    sizes = points.sum(1)
    order = np.lexsort((*points.T[:3], sizes))
    leaves = [order[i:i + LEAF] for i in range(0, len(order), LEAF)]
    top = np.array([points[x].max(0) for x in leaves])
    low = np.array([sizes[x].min() for x in leaves])
    for i, leaf in enumerate(leaves):
        near = np.flatnonzero(may_link(top[i], top[i:], low[i], low[i:], percent)) + i
        for j in near:
            other = leaves[j]
            ok = may_link(points[leaf][:, None], points[other][None], sizes[leaf][:, None], sizes[other][None], percent)
            ok &= label[leaf][:, None] != label[other][None]
            a, b = np.nonzero(np.triu(ok, 1) if i == j else ok)
            yield leaf[a], other[b]


def _close(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose parities allow a link."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("bits_a", "bits_b"))
            size_a, size_b = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            width, ok = np.array([min(len(i), len(j)) for i, j in zip(x, y)]), np.zeros(len(x), bool)
            for w in np.unique(width):
                at = np.flatnonzero(width == w)
                differ = folded([x[i] for i in at], w) ^ folded([y[i] for i in at], w)
                ok[at] = may_differ(differ, size_a[at], size_b[at], percent)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(ok)) for c in ("a", "b")], ["a", "b"])

    side = lambda s: points.select(F.col("set_id").alias(s), F.col("bits").alias(f"bits_{s}"), F.col("n_shingles").alias(f"size_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "bits_a", "bits_b", "size_a", "size_b") \
                .mapInArrow(near, "a long, b long")


def _verified(pairs: DataFrame, points: DataFrame, docs: DataFrame, words: int, percent: int, path: str) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids that really link; only their documents' texts are read, and their n-grams travel."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column("ga"), batch.column("gb")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            ok = pa.array(ok, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(ok), batch.column("b").filter(ok)], ["a", "b"])

    # written first, so that Spark knows their size when it plans how they meet the texts
    pairs = materialize(pairs, f"{path}/pairs")
    either = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = materialize(points.select("set_id", "doc_id").join(either, "set_id", "left_semi"), f"{path}/wanted")
    grams = materialize(_grams(docs, wanted, words), f"{path}/grams")
    side = lambda s: grams.select(F.col("set_id").alias(s), F.col("grams").alias(f"g{s}"))
    found = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "ga", "gb").mapInArrow(linked, "a long, b long")
    return materialize(found, f"{path}/links")


def components(edges: DataFrame, path: str) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over ``edges`` (``a``, ``b``).

    Each round links every node's neighbours to the smallest of them, written
    to a table so that lineage stays short; rounds grow with the logarithm of
    the longest chain.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b"), F.col("a"))).toDF("node", "next")
    now, k, before = edges.select("a", "b").distinct(), 0, None
    while True:
        around = both(now)
        least = around.groupBy("node").agg(F.min("next").alias("m")).select("node", F.least("node", "m").alias("root"))
        moved = around.join(least, "node").select(F.col("next").alias("a"), F.col("root").alias("b")) \
                      .union(least.select(F.col("node").alias("a"), F.col("root").alias("b")))
        now = materialize(moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                               .distinct(), f"{path}/round={k}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, k = state, k + 1
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document reachable over links.

    Documents link when ``100 * intersection >= percent * union`` of their
    distinct ``words``-grams.
    """
    spark = docs.sparkSession
    out = run_dir(spark, "jaccard")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = materialize(_set_ids(docs, words), f"{out}/sets")
    met = materialize(_meetings(docs.where("doc_id is not null"), words, percent, n_buckets), f"{out}/meetings")
    points = materialize(_points(ids, met), f"{out}/points")
    stars = met.select("set_id", F.explode("leaders").alias("leader")).where("set_id != leader").select(
        F.least("leader", "set_id").alias("a"), F.greatest("leader", "set_id").alias("b")).distinct()
    links = _verified(_close(stars, points, percent), points, docs, words, percent, f"{out}/near_leaders")
    roots = components(links, f"{out}/roots")
    labelled = met.join(roots, met["set_id"] == roots["node"], "left").select(
        "key", "set_id", F.coalesce("root", "set_id").alias("root"))
    apart = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n")) \
                    .where("low != high and n > 2").select("key")
    rest = labelled.join(apart, "key").join(points.select("set_id", "point", "bits"), "set_id")

    def search(table: pa.Table) -> pa.Table:
        at = np.array([np.frombuffer(v, np.int32) for v in table["point"].to_pylist()])
        own, label = table["set_id"].to_numpy(), table["root"].to_numpy()
        sizes, bits = at.sum(1), table["bits"].to_pylist()
        bits = folded(bits, min(map(len, bits)))
        found = []
        for a, b in tree_join(at, label, percent):
            ok = may_differ(bits[a] ^ bits[b], sizes[a], sizes[b], percent)
            found.append((own[a[ok]], own[b[ok]]))
        a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    pairs = rest.groupBy("key").applyInArrow(search, "a long, b long").distinct()
    more = _verified(pairs, points, docs, words, percent, f"{out}/near_others")
    roots = components(links.union(more), f"{out}/all_roots")
    grouped = ids.join(roots, ids["set_id"] == roots["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    first = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates of an earlier one; columns stay as they are.

    One row stays of those that share a ``doc_id``; rows without one all stay.
    """
    first = link_documents(docs, words, percent).where("component_id = doc_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("times"))
    once, several = (first.where(c).select("doc_id") for c in ("times = 1", "times > 1"))
    kept = docs.join(once, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    if not several.isEmpty():
        kept = kept.unionByName(docs.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(docs.columns)
