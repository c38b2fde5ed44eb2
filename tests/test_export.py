"""The per-report export on rows built here."""

import datetime as dt
import glob
import os

from fieldaudit.plans import findings
from fieldaudit.runtime import work_root


def test_one_task_writes_many_reports(spark, tmp_path):
    rows = [(1, "ml", "A", 'say "x", y', None, None, 0.5, 1), (1, "rules", "B", "i", "a", "c", 1.0, 2), (2, None, None, None, None, None, None, None)]
    schema = "report_id long, source string, label_code string, issue string, action_request string, category string, confidence double, rank int"
    table = spark.createDataFrame(rows, schema).coalesce(1).sortWithinPartitions("report_id", "rank")
    written = table.mapInArrow(findings._export_writer(str(tmp_path)), findings.EXPORT_SCHEMA)
    assert {r["report_id"]: r["rows_written"] for r in written.collect()} == {1: 2, 2: 0}
    header = "report_id,source,label_code,issue,action_request,category,confidence\n"
    assert (tmp_path / "findings_1.csv").read_text() == header + '1,ml,A,"say ""x"", y",,,0.5\n1,rules,B,i,a,c,1.0\n'
    assert (tmp_path / "findings_2.csv").read_text() == header


def test_texts_are_extracted_once(spark, tmp_path):
    # documents made up for the test: a path that comes twice, a missing text, an id without digits, a report without score
    at = dt.datetime(2026, 1, 1, 12)
    docs = [("a_b_71.pdf", "Service report 71", None, at, 1), ("a_b_71.pdf", "Service report 71", None, at, 1),
            ("a_b_72.pdf", None, "bad", at, 1), ("a_b_x.pdf", "no number", None, at, 1), ("a_b_73.pdf", "Service report 73", None, at, 1)]
    tables = {"report_texts": (docs, "path string, text string, decode_error string, received_at timestamp, size_bytes long"),
              "label_scores": ([("71", "P", 0.9, at, "m"), ("74", "P", 0.8, at, "m")],
                               "report_id string, label_code string, probability double, scored_at timestamp, model_version string"),
              "taxonomy": ([("P", 1, "pump", "mend it")], "code string, position int, issue string, action string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    runs = lambda: set(glob.glob(os.path.join(work_root(spark), "runs", "document_fields-*")))
    before = runs()
    counts = {r["report_id"]: r["rows_written"] for r in findings.export_findings_per_report(spark, str(tmp_path)).collect()}
    assert counts == {71: 3, 73: 0, 74: 1}
    assert len(runs() - before) == 1
