"""Latest scores, thresholds and the hybrid merge on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from fieldaudit.operators import merge as M
from fieldaudit.operators import scores as S

T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
SCORES = "report_id string, label_code string, probability double, scored_at timestamp, model_version string"
TAX = "code string, position int, issue string, action string"


def test_latest_scores_and_threshold(spark):
    rows = [("7001", "A", 0.9, T1, "m1"), ("SR-7001", "A", 0.4996, T2, "m2"),
            ("7001", "B", 0.5, T2, "m2"), ("7001", "B", float("nan"), T2, "m2"),
            ("7001", "C", None, T2, "m2"), ("abc", "A", 0.9, T2, "m2"),
            ("7002", "Z", 0.75, T1, "m1"), ("7002", "Z", 0.75, T1, "m1")]
    latest = S.latest_scores(spark.createDataFrame(rows, SCORES))
    got = {(r["report_id"], r["label_code"]): r["probability"] for r in latest.collect()}
    assert set(got) == {(7001, "A"), (7001, "B"), (7001, "C"), (7002, "Z")}
    assert got[(7001, "A")] == 0.4996 and got[(7001, "B")] == 0.5 and got[(7001, "C")] is None
    tax = spark.createDataFrame([("B", 0, "Issue B", "Fix B"), ("B", 1, "Other", "x")], TAX)
    found = {(r["report_id"], r["label_code"]): r for r in S.thresholded(latest, tax).collect()}
    assert set(found) == {(7001, "B"), (7002, "Z")}
    assert found[(7001, "B")]["issue"] == "Issue B" and found[(7002, "Z")]["issue"] is None


def test_dedupe_prefers_model_rows_and_is_idempotent(spark):
    rule = spark.createDataFrame(
        [("d1.pdf", "7", 1, "Admin", "Same issue", "act"), ("d2.pdf", "7", 1, "Admin", "Same issue", "act")],
        "path string, report_id string, rule_order int, category string, issue string, action_request string")
    tagged = M.tag_rule_rows(rule).withColumn("report_id", F.col("report_id").cast("long"))
    model = spark.createDataFrame([(7, "SAME_ISSUE", 0.6, "Same issue", "act", "ml"),
                                   (7, "OTHER", 0.9, "Other", "x", "ml")],
                                  "report_id long, label_code string, confidence double, issue string, "
                                  "action_request string, source string")
    merged = M.dedupe(M.union_rows(tagged, model))
    rows = {r["label_code"]: r for r in merged.collect()}
    assert rows["SAME_ISSUE"]["source"] == "ml" and rows["SAME_ISSUE"]["n_merged"] == 3
    again = M.dedupe(merged.drop("n_merged"))
    assert again.drop("n_merged").exceptAll(merged.drop("n_merged")).count() == 0
    ranked = M.rank(merged).orderBy("rank").collect()
    assert [r["label_code"] for r in ranked] == ["OTHER", "SAME_ISSUE"]


def test_rules_of_scored_reports_stay_however_common_a_number_is(spark):
    docs = [(f"scan_{i}.pdf", "1000000", 1, "Admin", "Late", "act") for i in range(300)]
    docs += [("a.pdf", "SR-7", 1, "Admin", "Late", "act"), ("a.pdf", "SR-7", 2, "Admin", "Odd", "act"), ("b.pdf", "8", 1, "Admin", "Late", "act"),
             ("c.pdf", None, 1, "Admin", "Late", "act"), ("d.pdf", "none", 1, "Admin", "Late", "act")]
    tagged = M.tag_rule_rows(spark.createDataFrame(
        docs, "path string, report_id string, rule_order int, category string, issue string, action_request string"))
    scored = spark.createDataFrame([(1000000,), (7,), (9,)], "report_id long")
    kept = M.pair_with_scored(tagged, scored)
    assert sorted(kept.columns) == sorted(tagged.columns)
    assert sorted((r["path"], r["rule_order"]) for r in kept.collect()) == sorted((d[0], d[2]) for d in docs if d[1] in ("1000000", "SR-7"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scored_reports_are_never_gathered_on_the_driver(spark):
    tagged = M.tag_rule_rows(spark.createDataFrame([("a", "5", 1, "c", "i", "r")], "path string, report_id string, rule_order int, category string, issue string, action_request string"))
    kept = M.pair_with_scored(tagged, spark.range(4, 7).withColumnRenamed("id", "report_id"))
    assert "Broadcast" not in plan(kept)
    assert [r["report_id"] for r in kept.collect()] == [5]


def test_latest_scores_need_no_join(spark):
    rows = [("r1", "A", 0.9, T1, "m1"), ("r1", "B", 0.2, T2, "m2"), ("1", "B", 0.4, T2, "m2")]
    latest = S.latest_scores(spark.createDataFrame(rows, SCORES))
    assert "Join" not in plan(latest)
    assert [(r["label_code"], r["probability"]) for r in latest.collect()] == [("B", 0.4)]
