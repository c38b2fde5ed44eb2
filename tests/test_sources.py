"""Scans of raw input files that the tests write, odd ones included."""

import csv
import json

import pytest

from fieldaudit.operators import labels
from fieldaudit.plans import forms, ingest
from fieldaudit.sources import files

FIELDS = ["repair_advice", "material_code", "quantity"]


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_csv(path, header, rows, mark=""):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(mark)
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def by_file(rows, *columns):
    out = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["row_index"])):
        out.setdefault(r["source_file"].rsplit("/", 1)[-1], []).append(tuple(r[c] for c in columns))
    return out


def test_form_cells_come_back_unchanged_under_any_header(spark, tmp_path):
    odd = ['line one\nline two\r\n, "quoted"', "  outer blanks\t", "é µ Ω \\ ' ;"]
    write_csv(tmp_path / "quote_1.csv", FIELDS, [odd, ["b", "", "0"], odd])
    write_csv(tmp_path / "quote_2.csv", ["quantity", "note", "repair_advice"], [["7", "ignored", "turned round"]], mark="﻿")
    write_csv(tmp_path / "quote_3.csv", FIELDS, [])
    found = by_file(files.scan_forms(spark, str(tmp_path), FIELDS).collect(), "row_index", *FIELDS)
    blank = found["quote_1.csv"].pop(1)
    assert blank[0:2] == (1, "b") and not blank[2] and blank[3] == "0"
    assert found == {"quote_1.csv": [(0, *odd), (2, *odd)], "quote_2.csv": [(0, "turned round", None, "7")]}


def test_bundled_forms_are_numbered_by_source_file(spark, tmp_path):
    rows = [["b.csv", "x"], ["a.csv", "1"], ["b.csv", "y"], ["a.csv", "2"]]
    write_csv(tmp_path / "bundle.csv", ["source_file", "quantity"], rows)
    found = by_file(files.scan_forms(spark, str(tmp_path), ["quantity"]).collect(), "row_index", "quantity")
    assert found == {"a.csv": [(0, "1"), (1, "2")], "b.csv": [(0, "x"), (1, "y")]}


def test_too_many_columns_fail(spark, tmp_path):
    write_csv(tmp_path / "wide.csv", [f"c{i}" for i in range(files.MAX_COLUMNS + 1)], [["1"] * (files.MAX_COLUMNS + 1)])
    with pytest.raises(Exception, match="more than"):
        files.scan_forms(spark, str(tmp_path), ["c1"]).collect()


def test_rows_carry_only_the_cells_they_have(spark):
    rows = spark.createDataFrame([("a", None, "b", None), (None,) * 4, ("", "", "", "d")], "c0 string, c1 string, c2 string, c3 string")
    assert [r[0] for r in rows.select(files.row_cells(rows.columns)).collect()] == [["a", None, "b"], [], ["", "", "", "d"]]


def test_short_and_long_rows_and_folder_names(spark, tmp_path):
    widest = [f"c{i}" for i in range(files.MAX_COLUMNS)]
    write_csv(tmp_path / "source_file=one.csv/part.csv", widest, [["1"], ["", "2"], [str(i) for i in range(files.MAX_COLUMNS)]])
    write_csv(tmp_path / "source_file=two.csv/part.csv", ["c1", "", "c0"], [["x", "y", "z", "beyond the header"], ["x"]])
    last = widest[-1]
    found = by_file(files.scan_forms(spark, str(tmp_path), ["c0", "c1", last]).collect(), "row_index", "c0", "c1", last)
    assert found == {"one.csv": [(0, "1", None, None), (1, None, "2", None), (2, "0", "1", last[1:])],
                     "two.csv": [(0, "z", "x", None), (1, None, "x", None)]}


def test_structured_files_without_an_object_keep_their_content(spark, tmp_path):
    # The broken contents are made up for the test.
    good = {"report_id": 71, "flags": {"pump": True, "tank": "no", "other": [1]}, "excerpts": {"comments": "a\nb"}, "unknown": 1}
    contents = {"good": json.dumps(good, indent=1), "bare": "{}", "empty": "", "cut": '{"report_id": "7', "list": "[1]", "word": "null"}
    for name, text in contents.items():
        write(tmp_path / f"{name}.json", text)
    rows = {r["source_file"].rsplit("/", 1)[-1][:-5]: r for r in files.scan_structured(spark, str(tmp_path)).collect()}
    assert {k: r["corrupt_record"] for k, r in rows.items()} == {k: None if k in ("good", "bare") else v for k, v in contents.items()}
    assert rows["good"]["report_id"] == "71" and rows["good"]["excerpts"]["comments"] == "a\nb"
    assert rows["good"]["flags"] == {"pump": True, "tank": False, "other": None}
    assert rows["bare"]["report_id"] is None


def test_label_lines_keep_their_numbers_when_files_are_split(spark, tmp_path):
    lines = ["﻿report_id,codes", *[f"{i},A;B" for i in range(400)], "", "7,C\r"]
    write(tmp_path / "labels_1.csv", "\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        scanned = files.scan_label_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 1
        found = {r["line_no"]: r["line"] for r in scanned.collect()}
        parsed = {r["line_no"]: (r["report_id"], r["label_list"]) for r in labels.parse_label_lines(scanned).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [found[i].lstrip("﻿") for i in range(len(lines))] == [t.lstrip("﻿") for t in lines]
    assert len(parsed) == 401 and parsed[1] == (0, ["A", "B"]) and parsed[402] == (7, ["C"])


def test_missing_findings_are_an_empty_table(spark, tmp_path):
    none = files.scan_findings(spark, str(tmp_path / "nothing"))
    write_csv(tmp_path / "findings_1.csv", ["issue", "confidence", "row_index"], [["late", "0.5", "3"], ["odd", "x", ""]])
    some = files.scan_findings(spark, str(tmp_path / "*.csv"))
    assert none.count() == 0 and none.dtypes == some.dtypes
    assert {(r["issue"], r["confidence"], r["row_index"], r["category"]) for r in some.collect()} == {("late", 0.5, 3, None), ("odd", None, None, None)}


def test_ingested_files_feed_the_other_jobs(spark, tmp_path):
    raw, out = tmp_path / "raw", str(tmp_path / "tables")
    write_csv(raw / "quotes/quote_71.csv", FIELDS, [["short", "M1", "two"], ["Replace the pump", "M2", "1"]])
    write_csv(raw / "quotes/quote_72.csv", FIELDS, [["Replace the pump", "M2", "1"]])
    write_csv(raw / "forms/service_71.csv", ["arrival_time"], [["08:00"]])
    write(raw / "structured/structured_71.json", '{"report_id": "71"}')
    write(raw / "structured/structured_72.json", "")
    write(raw / "labels/labels_1.csv", "report_id,codes\n71,A\n\n72,B")
    write(raw / "labels/labels_2.csv", "report_id,codes\n")
    short = lambda rows: {(r["kind"], r["source_file"].rsplit("/", 1)[-1]): (r["n_rows"], r["n_rejected"], r["n_findings"]) for r in rows.collect()}
    want = {("quote", "quote_71.csv"): (2, 0, 0), ("quote", "quote_72.csv"): (1, 0, 0), ("service", "service_71.csv"): (1, 0, None),
            ("structured", "structured_71.json"): (1, 0, None), ("structured", "structured_72.json"): (0, 1, None),
            ("labels", "labels_1.csv"): (2, 0, None), ("labels", "labels_2.csv"): (0, 0, None)}
    assert short(ingest.ingest(spark, str(raw), out)) == want
    issues = forms.score_quote_forms(spark, out)
    assert "71" in {r["report_id"] for r in issues.collect()}
    issues.coalesce(1).write.csv(str(raw / "findings"), header=True)
    again = short(ingest.ingest(spark, str(raw), str(tmp_path / "again")))
    assert again[("quote", "quote_71.csv")][2] == issues.where("report_id = '71'").count() > 0


def test_bundled_records_equal_single_files(spark, tmp_path):
    # contents made up for the test, some of them broken on purpose
    contents = {"good": '{"report_id": "71",\n "excerpts": {"comments": "a \\"b\\", c"}}\n', "empty": "", "cut": ' {"report_id": "7\r\n', "quote": '"', "word": "nul\\"}
    for name, text in contents.items():
        write(tmp_path / f"single/{name}.json", text)
    files.write_bundles(spark.createDataFrame([*contents.items()], "source_file string, content string").coalesce(1), str(tmp_path / "bundled"))
    single, bundled = (ingest.scan_records(spark, str(tmp_path / a), str(tmp_path / b)).collect() for a, b in (("single", "none"), ("none", "bundled")))
    name = lambda r: r["source_file"].rsplit("/", 1)[-1].removesuffix(".json")
    assert len(bundled) == len(single) == len(contents)
    assert {name(r): r[1:] for r in bundled} == {name(r): r[1:] for r in single}
    assert {r["source_file"]: r["corrupt_record"] for r in bundled} == {k: None if k == "good" else v for k, v in contents.items()}
