"""Label parsing, assignment and the training table."""

import pandas as pd

import pytest
from fieldaudit.operators import labels as L
from fieldaudit.plans import dataset as PDS


def test_parse_label_lines_built(spark):
    # invented label file lines for the test
    lines = [("l/a.csv", 0, "﻿report_id;labels;note"),
             ("l/a.csv", 1, '"SR-12-9;A; B ;;"'),  # ' B ' falls in the note column
             ("l/a.csv", 2, "  \r"),
             ("l/a.csv", 3, "#13;\"X;Y\";n"),
             ("l/a.csv", 4, "unknown;A"),
             ("l/b.csv", 0, "report_id,label_codes"),
             ("l/b.csv", 1, "12,"),
             ("l/b.csv", 2, " 14 ")]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    got = {(r["file"], r["line_no"]): (r["report_id"], list(r["label_list"]))
           for r in L.parse_label_lines(df).collect()}
    assert got == {("l/a.csv", 1): (12, ["A"]), ("l/a.csv", 3): (13, ["X", "Y"]),
                   ("l/a.csv", 4): (None, ["A"]), ("l/b.csv", 1): (12, []), ("l/b.csv", 2): (14, [])}
    latest = {r["report_id"]: (list(r["label_list"]), r["n_lines"])
              for r in L.latest_assignment(L.parse_label_lines(df)).collect()}
    assert latest == {12: ([], 2), 13: (["X", "Y"], 1), 14: ([], 1)}


def test_training_table_and_coverage_laws(spark, small_dir):
    table = PDS.training_inputs(spark, small_dir)
    codes = [c for c in table.columns if c.isupper()]
    assert codes and all(table.schema[c].dataType.simpleString() == "int" for c in codes)
    assert table.count() == table.select("source_file").distinct().count()
    cov = PDS.label_coverage(spark, small_dir).first()
    assert cov["n_both"] + cov["n_label_only"] == cov["n_label_ids"]
    assert cov["n_both"] + cov["n_record_only"] == cov["n_record_ids"]
    sides = {r["side"]: r["count"] for r in
             PDS.orphan_report_ids(spark, small_dir).groupBy("side").count().collect()}
    assert sides.get("label_only", 0) == cov["n_label_only"]
    assert sides.get("record_only", 0) == cov["n_record_only"]
    sample = PDS.sample_orphan_ids(spark, small_dir).collect()
    for side in ("label_only", "record_only"):
        ranks = sorted(r["rank"] for r in sample if r["side"] == side)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_label_file_without_header_fails(spark):
    from fieldaudit.operators.labels import parse_label_lines
    # A label file made up for the test: its header line is blank.
    lines = spark.createDataFrame([("a.csv", 0, " "), ("a.csv", 1, "12,PUMP")], "file string, line_no long, line string")
    with pytest.raises(Exception, match="lacks a report_id"):
        parse_label_lines(lines).collect()


def test_label_file_with_many_columns(spark):
    from fieldaudit.operators.labels import parse_label_lines
    # A label file made up for the test: both columns stand after the eighth.
    lines = spark.createDataFrame([("a.csv", 0, "a,b,c,d,e,f,g,h,report_id,codes"), ("a.csv", 1, "1,2,3,4,5,6,7,8,12,PUMP")],
                                  "file string, line_no long, line string")
    assert [(r["report_id"], r["label_list"]) for r in parse_label_lines(lines).collect()] == [(12, ["PUMP"])]
