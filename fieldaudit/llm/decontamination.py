"""Benchmark decontamination: find and remove training text that repeats test items.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z lower-cased. Every ten consecutive words of a test item are a window;
a shorter item is one window. The hashed windows form the set that is sent to
every executor, documents are scanned word by word against it, and each hit is
confirmed by a second, independent hash of its words.

A null or empty text has no words, so it is never contaminated; an item without
words matches nothing. Repeated document rows are judged one by one. With an
empty benchmark nothing is hit. Clashing result names replace input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.windows import hashed_windows

WINDOW = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most test windows that are sent to every executor, about 100 MB; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def words_of(text: Column) -> Column:
    """Normalised words of a text; A-Z is lower-cased, other letters stay as they are."""
    return F.filter(F.split(_ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda w: w != "")


def _ascii_lower(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike("[A-Z]"), F.translate(text, upper, upper.lower())).otherwise(text)


def _with_hashes(df: DataFrame) -> DataFrame:
    """Two independent hashes of every word, as columns so that each is computed once."""
    return df.withColumns({"h": F.transform("words", lambda w: F.xxhash64(w)),
                           "g": F.transform("words", lambda w: F.hash(F.lit("check"), w))})


def _with_windows(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``probes``: every window of the given lengths as start, length and both hashes.

    Explode them with the outer form: for the inner one the optimizer adds a
    filter on the array's size, which computes all of this a second time.
    """
    for k in lengths:
        df = df.withColumns({f"h{k}": hashed_windows(F.col("h"), k), f"g{k}": hashed_windows(F.col("g"), k)})
    each = [F.transform(F.arrays_zip(F.col(f"h{k}").alias("a"), F.col(f"g{k}").alias("b")), lambda x, i: F.struct(
        i.alias("start"), F.lit(k).alias("length"), x["a"].alias("hash"), x["b"].alias("check"))) for k in lengths]
    none = F.array().cast("array<struct<start:int,length:int,hash:bigint,check:bigint>>")
    return df.withColumn("probes", F.concat(none, *each))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of all items: two hashes, ``length`` and the ``items`` that hold it."""
    words = items.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.when(length > 0, F.sequence(F.lit(1), F.size("words") - length + 1))
    part = F.slice("words", F.col("start"), F.col("length"))
    each = words.select("item", "words", length.alias("length"), F.explode_outer(starts).alias("start")) \
                .where("start is not null").select("item", "length", part.alias("words"))
    return (_with_hashes(each).select("item", "length", F.xxhash64("length", "h").alias("hash"),
                                      F.xxhash64("length", "g").alias("check"))
                              .groupBy("hash", "check", "length").agg(F.collect_set("item").alias("items")))


def find_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and ``items``.

    ``hit_spans`` are start and length, in words, of every confirmed window and
    ``items`` the test items found, sorted. Texts never leave their partition:
    only hits and one short row per document are shuffled.
    """
    windows = benchmark_windows(items).cache()
    facts = windows.agg(F.count(F.lit(1)).alias("n"), F.collect_set("length").alias("lengths")).first()
    known = F.broadcast(windows) if facts["n"] <= BROADCAST_WINDOWS else windows
    scan = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       words_of(F.col(text)).alias("words"))
    itself = F.array(F.struct(F.lit(-1).alias("start"), F.lit(0).alias("length"),
                              F.lit(0).cast("long").alias("hash"), F.lit(0).cast("long").alias("check")))
    probes = _with_windows(_with_hashes(scan), sorted(facts["lengths"])).select(
        "row", "doc_id", F.size("words").alias("n_words"), F.concat(itself, "probes").alias("probes"))
    found = (probes.select("row", "doc_id", "n_words", F.explode_outer("probes").alias("p"))
                   .select("row", "doc_id", "n_words", "p.*")
                   .join(known, ["hash", "check", "length"], "left")
                   .where((F.col("start") < 0) | F.col("items").isNotNull())
                   .withColumn("span", F.when(F.col("start") >= 0, F.struct("start", "length"))))
    merged = found.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set("span")).alias("hit_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "hit_spans", F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["until"], s["start"] + s["length"]).alias("until"),
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(s["start"], a["until"]))).alias("n")),
        lambda a: a["n"])
    return merged.select("doc_id", "n_words", covered.alias("n_hit"), "hit_spans", "items")


def remove_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Documents without a hit, with their columns unchanged; rows without an id stay."""
    hit = find_hits(docs, items, doc_id, text).where("n_hit > 0").select(F.col("doc_id").alias(doc_id))
    return docs.join(hit, doc_id, "left_anti").select(docs.columns)
