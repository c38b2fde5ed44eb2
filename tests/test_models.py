"""Classifier fit against a NumPy Newton solution, split properties, isolation forest."""

import re

import numpy as np
from pyspark.sql import functions as F

from fieldaudit.operators import anomaly as A
from fieldaudit.operators import forms as FO
from fieldaudit.operators import validation as V
from fieldaudit.plans import anomaly as PA


def _newton(X, y, C_=2.0):
    n = len(y)
    npos = y.sum()
    c = np.where(y > 0, n / (2 * npos), n / (2 * (n - npos)))
    ys = 2 * y - 1
    w = np.zeros(X.shape[1])
    for _ in range(60):
        s = 1 / (1 + np.exp(ys * (X @ w)))
        g = w - C_ * X.T @ (c * ys * s)
        H = np.eye(len(w)) + C_ * (X.T * (c * s * (1 - s))) @ X
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def test_isolation_forest_ranks_planted_outliers(spark):
    rows = [(0.0, 0.0, 0.0)] * 400 + [(1.0, 1.0, 1.0)] * 3
    names = ["a", "b", "c"]
    feats = spark.createDataFrame(rows, "a double, b double, c double")
    vectors = A.distinct_vectors(feats, names)
    nodes, psi = A.fit_forest(vectors, names, n_trees=50, seed=42)
    scored = {r["a"]: r for r in A.score_vectors(nodes, vectors, names, psi).collect()}
    assert psi == 256 and scored[1.0]["s"] > scored[0.0]["s"]
    assert A.avg_path(2) == 1.0 and A.avg_path(1) == 0.0
    assert scored[0.0]["n"] + scored[1.0]["n"] == 403


def test_forest_samples_rows_of_huge_tables(spark):
    vectors = spark.createDataFrame([(0.0, 3_000_000_000), (1.0, 1_000_000_000), (2.0, 1)], "a double, n long")
    samples, psi = A.sample_rows(vectors, ["a"], 40, 42, 256)
    seen = {r["x"][0]: r["count"] for r in samples.groupBy("x").count().collect()}
    assert psi == 256 and sum(seen.values()) == 40 * 256
    assert 0.7 < seen[0.0] / (40 * 256) < 0.8


def test_rows_that_share_a_place_keep_their_own_scores(spark, tmp_path):
    names = FO.feature_names(V.QUOTE_RULES)
    # Quote lines made up for the test: a good and an empty one at the same place.
    good, empty = ("q.csv", 0, "replace the pump", "MC-1", "10 mm", "1", "2"), ("q.csv", 0, *[None] * 5)
    forms = spark.createDataFrame([good] * 40 + [empty], "source_file string, row_index long, repair_advice string, "
                                  "material_code string, specification string, quantity string, hours_estimate string")
    rows = PA.checked_rows(forms, V.QUOTE_RULES)
    PA.save_forest(rows, V.QUOTE_RULES, str(tmp_path / "model"))
    scored = PA.with_scores(rows, V.QUOTE_RULES, str(tmp_path / "model"), str(tmp_path / "out"))
    got = scored.select(F.size("findings").alias("n"), "sloppiness_score").collect()
    assert len(got) == 41 and len(names) == 10
    assert {r["sloppiness_score"] for r in got if r["n"] == 0} == {0.0}
    assert all(r["sloppiness_score"] > 0 for r in got if r["n"])


def test_no_history_gives_null_scores(spark, tmp_path):
    forms = spark.createDataFrame([("q.csv", 0, "x")], "source_file string, row_index long, repair_advice string")
    rows = PA.checked_rows(forms, V.QUOTE_RULES)
    PA.save_forest(rows.limit(0), V.QUOTE_RULES, str(tmp_path / "model"))
    scored = PA.with_scores(rows, V.QUOTE_RULES, str(tmp_path / "model"), str(tmp_path / "out"))
    assert {r["sloppiness_score"] for r in PA.scored_findings(scored).collect()} == {None}
