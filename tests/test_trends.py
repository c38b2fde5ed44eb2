"""Versions, drift, patterns and spellings on small built tables with expected rows."""

import datetime as dt

from fieldaudit.plans import findings as PF
from fieldaudit.plans import forms
from fieldaudit.plans import trends

DAY = [dt.datetime(2026, 1, d, 12) for d in range(1, 5)]


def test_resolution_status(spark):
    versions = [("7", "a", DAY[0]), ("7", "b", DAY[1]), ("7", "c", DAY[2]), ("8", "d", DAY[0]), (None, "e", DAY[0])]
    found = [("7", "a", DAY[0], 1, "hours"), ("7", "a", DAY[0], 2, "run log"), ("7", "c", DAY[2], 2, "run log"),
             ("8", "d", DAY[0], 1, "hours"), (None, "e", DAY[0], 1, "hours")]
    schema = "report_id string, path string, received_at timestamp"
    got = trends.resolution_status(spark.createDataFrame(versions, schema),
                                   spark.createDataFrame(found, schema + ", rule_order int, issue string"))
    assert {(r["report_id"], r["rule_order"]): (r["n_versions"], r["n_violating"], r["first_reported"], r["resolved_at"], r["status"])
            for r in got.collect()} == {("7", 1): (3, 1, DAY[0], DAY[1], "resolved"), ("7", 2): (3, 2, DAY[0], None, "open"),
                                        ("8", 1): (1, 1, DAY[0], None, "open")}


def test_record_drift(spark):
    fields = ("source_file string, received_at timestamp, arrival string, departure string, total_time_spent string, "
              "attributes_filled boolean, flags map<string,boolean>, excerpts struct<comments string, attributes string>")
    new = [("n", DAY[0], "8:00", None, " ", i < 3, {"leak": i < 1}, ("c", None)) for i in range(10)]
    old = [("o", None, None, None, None, None, {"leak": i < 1, "cold": None} if i < 4 else None, None) for i in range(5)]
    frame = lambda rows: spark.createDataFrame(rows, fields)
    got = {r["measure"]: r for r in trends.record_drift(frame(new), frame(old)).collect()}
    assert got["attributes_filled"]["new_rate"] == 0.3 and got["attributes_filled"]["historical_rate"] == 0
    assert abs(got["flag__leak"]["drift"] - (0.1 - 0.2)) < 1e-12
    assert got["flag__cold"]["new_rate"] == 0 and got["filled__arrival"]["new_rate"] == 1
    assert got["filled__total_time_spent"]["new_rate"] == 0 and got["filled__arrival"]["month"] == dt.date(2026, 1, 1)
    assert {r["historical_rate"] for r in trends.record_drift(frame(new), frame(old).limit(0)).collect()} == {None}


def test_complaint_patterns(spark):
    rows = [(["leak"], ["PUMP", "PUMP"])] * 3 + [(["leak", "noise"], ["OTHER"])] * 2 + [(["noise"], [])]
    got = trends.complaint_patterns(spark.createDataFrame(rows, "cues array<string>, label_list array<string>"), ["PUMP"])
    assert [tuple(r) for r in got.collect()] == [("leak", "PUMP", 3, 0.6)]


def test_material_spellings(spark):
    # Quote lines made up for the test; the last spelling's line has no quantity.
    rows = [("q.csv", i, "replace pump", c, "10 mm", q, "1") for i, (c, q) in enumerate(
        [("MC- 1", "1"), ("mc-1", "1"), ("mc-1", "1"), (" mc-1 ", None), (" ", "1"), ("#N/A", "1"), (None, "1")])]
    frame = spark.createDataFrame(rows + rows[:1], "source_file string, row_index long, repair_advice string, "
                                  "material_code string, specification string, quantity string, hours_estimate string")
    assert {tuple(r) for r in forms.normalized_codes(frame).collect()} == {
        ("MC- 1", "MC-1", 1, 4, 0.25), ("mc-1", "MC-1", 2, 4, 0.25), (" mc-1 ", "MC-1", 1, 4, 0.25)}


def test_merge_all_prefers_the_model_and_counts_form_rows(spark):
    cols = "report_id long, source string, label_code string, issue string, category string, action_request string, confidence double, rule_order int"
    rule = (1, "rules", "A", "a", "Admin", "fix", 1.0, 1)
    frame = lambda rows: spark.createDataFrame(rows, cols)
    got = PF.merge_all(frame([rule, (None, *rule[1:])]), frame([rule, rule, (1, "rules", "B", "b", "Admin", "fix", 1.0, 2)]),
                       frame([(1, "ml", "A", "a", None, "see", 0.6, None)]))
    assert {(r["report_id"], r["label_code"], r["source"], r["action_request"], r["n_form_rows"]) for r in got.collect()} == {
        (1, "A", "ml", "see", 2), (1, "B", "rules", "fix", 1)}
