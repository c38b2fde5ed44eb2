"""How far the word use of a language's sources lies apart.

Each language keeps the terms of at least ``MIN_DOCUMENTS`` of its documents. A
source's count of a term becomes a rate in billionths, and the distance of two
rates ``p`` and ``q`` is ``(p - q)² / (p + q)``, rounded down. All of it is whole
numbers, so results do not depend on how the work is split.

To compare all sources of a language, its vocabulary is dealt into slices. In a
slice the terms are reordered so that equal counts stand together, every
source's column becomes runs of equal rates, and a pair of sources is compared
run by run: the distance where two runs meet, times the terms that they share.
Only a source's non-zero counts are ever stored, and sources meet as one number
for each pair and slice.

A null text, language or source is read as empty. A source without terms takes
part with its smoothed rates, and in a language without kept terms all distances
are 0. Repeated rows count each, other columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.llm.hashing import slices
from fieldaudit.runtime import materialize, run_dir

#: Documents of a language that a term must be in.
MIN_DOCUMENTS = 10
#: Terms in a slice of a vocabulary.
SLICE_TERMS = 50_000
#: Entries that a task counts in memory before it hands them on.
HELD_TERMS = 300_000
#: Sources whose counts decide the order of terms in a slice; any order gives the same result.
ORDERING_SOURCES = 8

TERM = re.compile(rb"[A-Za-z\x80-\xff]+")


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences and documents of each term.

    A source without any term has one row with a null term. Counts are added up
    within tasks first, so a source with most of the documents stays small.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, docs_with, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in slices(batches, "text"):
            columns = (batch.column("lang"), batch.column("source"), batch.column("text").cast(pa.binary()))
            for lang, source, text in zip(*(c.to_pylist() for c in columns)):
                words = TERM.findall(text.lower())
                often[lang, source].update(words)
                docs_with[lang, source].update(set(words))
            held = sum(map(len, often.values()))
            if held > HELD_TERMS:
                yield from hand_on(often, docs_with)
                often.clear()
                docs_with.clear()
        yield from hand_on(often, docs_with)

    def hand_on(often: dict, docs_with: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in often.items():
            terms = [None, *counts]
            n = [0, *counts.values()]
            found = docs_with[lang, source]
            columns = [[lang] * len(n), [source] * len(n), terms, n, [0, *map(found.__getitem__, counts)]]
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "n_docs"])

    counted = texts.mapInArrow(run, "lang string, source string, term binary, n long, n_docs long")
    return (counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
                   .withColumn("term", F.col("term").cast("string")))


def rate(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1; exact for counts of any size."""
    whole = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", whole, F.nullif(total + 2 * terms, F.lit(0)).cast("decimal(20,0)")) + 1


def rates(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Rates of all kept terms that a source uses, and one row per source with its rate of absent terms.

    The first has ``lang, source, term, p, q`` (``q``: the rate in the whole
    language), the second ``lang, source, n_terms, absent``.
    """
    words = counts.where("term is not null")
    kept = words.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("in_docs")).where(F.col("in_docs") >= min_documents)
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("total_lang"))
    used = words.join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                     .fillna(0, ["total", "n_terms", "total_lang"]))
    found = (used.select("lang", "source", "term", "n", "n_lang").join(sources, ["lang", "source"])
                 .select("lang", "source", "term", rate(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
                         rate(F.col("n_lang"), F.col("total_lang"), F.col("n_terms")).alias("q")))
    return found, sources.select("lang", "source", "n_terms", rate(F.lit(0), F.col("total"), F.col("n_terms")).alias("absent"))


def runs(at: np.ndarray, p: np.ndarray, absent: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and values of the runs of a column with ``p`` at the places ``at`` and ``absent`` elsewhere."""
    starts = np.union1d(np.append(at, 0), at + 1)
    found = np.searchsorted(at, starts)
    hit = np.append(at, -1)[found] == starts
    values = np.where(hit, np.append(p, absent)[found], absent)
    new = np.append(True, values[1:] != values[:-1])
    return starts[new], values[new]


def run_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n_terms: int) -> int:
    """Sum of the distances of two columns of ``n_terms`` terms, one product per pair of runs that meet."""
    starts = np.union1d(a[0], b[0])
    starts = starts[starts < n_terms]
    p, q = (values[np.searchsorted(begin, starts, "right") - 1] for begin, values in (a, b))
    return int(((p - q) ** 2 // (p + q) * np.diff(starts, append=n_terms)).sum())


def cluster_equal_counts(term: np.ndarray, source: np.ndarray, p: np.ndarray, n_terms: int) -> np.ndarray:
    """New place of every term, such that terms with equal rates in the largest sources are neighbours."""
    largest = np.argsort(-np.bincount(source), kind="stable")[:ORDERING_SOURCES]
    columns = np.zeros((len(largest), n_terms), np.int64)
    for row, s in enumerate(largest):
        columns[row, term[source == s]] = p[source == s]
    place = np.empty(n_terms, np.int64)
    place[np.lexsort(columns[::-1])] = np.arange(n_terms)
    return place


def compare_slice(found: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of all pairs of a language's sources over one slice of its terms."""
    names, distance = sources["source"].to_pylist(), lambda i, j: 0
    if len(found):
        number = {s: i for i, s in enumerate(names)}
        coded = found["term"].combine_chunks().dictionary_encode()
        term, n_terms, p = coded.indices.to_numpy(), len(coded.dictionary), found["p"].to_numpy()
        source = np.array([number[s] for s in found["source"].to_pylist()], np.int64)
        place = cluster_equal_counts(term, source, p, n_terms)[term]
        order = np.lexsort((place, source))
        edges = np.searchsorted(source[order], np.arange(len(names) + 1))
        columns = [runs(place[order[x:y]], p[order[x:y]], absent)
                   for x, y, absent in zip(edges, edges[1:], sources["absent"].to_pylist())]
        distance = lambda i, j: run_distance(columns[i], columns[j], n_terms)
    pairs = [(i, j) for i in range(len(names)) for j in range(i)]
    made = (sources["lang"].to_pylist()[:1] * len(pairs), [names[i] for i, _ in pairs], [names[j] for _, j in pairs],
            [distance(i, j) for i, j in pairs])
    kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(made, kinds)], ["lang", "source", "item", "value"])


def source_distances(found: DataFrame, sources: DataFrame, slice_terms: int = SLICE_TERMS) -> DataFrame:
    """``lang, source, item, value``: the distance of every source to each other one of its language."""
    n_slices = F.ceil(F.col("n_terms") / slice_terms)
    sizes = sources.groupBy("lang").agg(F.first("n_terms").alias("n_terms"))
    dealt = found.join(sizes, "lang").select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), n_slices).alias("slice"))
    everywhere = sources.where("n_terms > 0").select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"))
    parts = dealt.groupBy("lang", "slice").cogroup(everywhere.groupBy("lang", "slice")).applyInArrow(
        compare_slice, "lang string, source string, item string, value long")
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = summed.unionByName(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    alone = sources.where("n_terms = 0").select("lang", "source")
    return both.unionByName(alone.join(alone.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long")))


def telling_terms(found: DataFrame, top: int = 10) -> DataFrame:
    """``lang, source, item, value``: terms that a source uses more than its language does, the ``top`` by distance."""
    p, q = F.col("p"), F.col("q")
    value = F.call_function("div", (p - q) * (p - q), p + q).alias("value")
    return ranked(found.where(p > q).select("lang", "source", F.col("term").alias("item"), value)).where(F.col("rank") <= top)


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit(docs: DataFrame) -> DataFrame:
    """Both reports as ``lang, source, part, item, value, rank``: ``pair`` rows name sources, ``term`` rows terms."""
    out = run_dir(docs.sparkSession, "source_divergence")
    found, sources = rates(materialize(count_terms(docs), f"{out}/counts"))
    found, sources = materialize(found, f"{out}/rates"), materialize(sources, f"{out}/sources")
    parts = {"pair": ranked(source_distances(found, sources)), "term": telling_terms(found)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.unionByName(term)
