"""Isolation forest over form defect features (Liu, Ting and Zhou, ICDM 2008).

Rows collapse to a table of distinct feature vectors with counts. Each tree
draws ``ψ = min(256, n)`` distinct *row numbers* and finds their vectors through
running counts, so a vector is sampled as often as it occurs, whatever the
number of rows. Trees split on random non-constant features at uniform random
points down to depth ``ceil(log2 ψ)`` and grow in parallel, one group of ψ rows
each. The node table is bounded by the number of trees and ψ; it is all that a
scoring task needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649
#: Slices of the vector table in which running counts are taken.
SLICES = 1024

NODE_SCHEMA = ("tree_id long, node_id int, feature int, threshold double, "
               "left int, right int, size long, depth int")


def avg_path(n: float) -> float:
    """Average unsuccessful-search path length c(n) of a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes ``(node_id, feature, threshold, left, right, size, depth)`` of one tree."""
    nodes: list[list] = []
    stack = [(np.arange(len(X)), 0, None)]
    while stack:
        rows, depth, parent = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(rows), depth])
        if parent is not None:
            p, side = parent
            nodes[p][3 if side == "l" else 4] = node_id
        if depth >= max_depth or len(rows) <= 1:
            continue
        sub = X[rows]
        lo, hi = sub.min(0), sub.max(0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            continue
        f = int(usable[rng.integers(len(usable))])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        nodes[node_id][1], nodes[node_id][2] = f, thr
        stack.append((rows[~go_left], depth + 1, (node_id, "r")))
        stack.append((rows[go_left], depth + 1, (node_id, "l")))
    return [tuple(n) for n in nodes]


def distinct_vectors(features: DataFrame, names: list[str]) -> DataFrame:
    """Distinct feature vectors with their row counts ``n``."""
    return features.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))


def sample_rows(vectors: DataFrame, names: list[str], n_trees: int, seed: int, max_samples: int) -> tuple[DataFrame, int]:
    """``tree_id`` and ``x``, the vectors of the rows that each tree draws, and ψ.

    Only the slices' row totals and the drawn row numbers pass through the driver.
    """
    spark = vectors.sparkSession
    sliced = vectors.withColumn("slice", F.pmod(F.xxhash64(*names), F.lit(SLICES)).cast("int"))
    totals = sliced.groupBy("slice").agg(F.sum("n").alias("n")).orderBy("slice").collect()
    ends = np.cumsum([r["n"] for r in totals], dtype=np.int64)
    n_rows = int(ends[-1]) if totals else 0
    psi = min(max_samples, n_rows)
    drawn = []
    for t in range(n_trees if n_rows else 0):
        rows = np.random.default_rng([seed, t]).choice(n_rows, psi, replace=False)
        at = np.searchsorted(ends, rows, "right")
        drawn += [(t, int(totals[a]["slice"]), int(r - (ends[a] - totals[a]["n"]))) for a, r in zip(at, rows)]
    picks = spark.createDataFrame(drawn, "tree_id long, slice int, row long")
    running = sliced.withColumn("end", F.sum("n").over(Window.partitionBy("slice").orderBy(*names)))
    found = picks.join(running, (picks["slice"] == running["slice"]) & (F.col("row") < F.col("end"))
                       & (F.col("row") >= F.col("end") - F.col("n")))
    return found.select("tree_id", F.array(*names).alias("x")), psi


def fit_forest(vectors: DataFrame, names: list[str], n_trees: int = 200, seed: int = 42,
               max_samples: int = 256) -> tuple[DataFrame, int]:
    """The node table of ``n_trees`` isolation trees, and ψ; without rows there are no nodes."""
    samples, psi = sample_rows(vectors, names, n_trees, seed, max_samples)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree_id"].iloc[0])
        nodes = grow_tree(np.stack(pdf["x"].to_list()), np.random.default_rng([seed, t, 1]), max_depth)
        return pd.DataFrame([(t, *node) for node in nodes],
                            columns=["tree_id", "node_id", "feature", "threshold", "left", "right", "size", "depth"])

    return samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA), psi


def mean_path(trees: list[pd.DataFrame], X: np.ndarray) -> np.ndarray:
    """Mean path length E[h(x)] of every row of ``X`` over the trees (nodes in order of their ids)."""
    total = np.zeros(len(X))
    for tree in trees:
        feature, threshold, left, right = (tree[c].to_numpy() for c in ("feature", "threshold", "left", "right"))
        length = tree["depth"].to_numpy() + np.array([avg_path(s) for s in tree["size"]])
        at = np.zeros(len(X), np.int64)
        while (inner := feature[at] >= 0).any():
            goes_left = X[np.arange(len(X)), feature[at]] < threshold[at]
            at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
        total += length[at]
    return total / len(trees)


def score_vectors(nodes: DataFrame, vectors: DataFrame, names: list[str], psi: int) -> DataFrame:
    """``vectors`` with their isolation score ``s = 2^(−E[h] / c(ψ))``; null when there are no trees."""
    if psi == 0:
        return vectors.withColumn("s", F.lit(None).cast("double"))
    table = nodes.toPandas().sort_values(["tree_id", "node_id"])
    trees = [tree for _, tree in table.groupby("tree_id")]
    scale = avg_path(psi) or 1.0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(s=2.0 ** (-mean_path(trees, pdf[names].to_numpy(np.float64)) / scale))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(score, f"{kept}, s double")


def offset(scored: DataFrame, contamination: float = 0.15) -> float | None:
    """The (1 − contamination) percentile of ``s`` over all rows (vectors weighted by ``n``)."""
    return scored.agg(F.percentile("s", F.lit(1.0 - contamination), F.col("n")).alias("q")).first()["q"]
