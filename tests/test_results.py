"""Results that users read, against plain Python over the same tables or over rows built here."""

import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from fieldaudit.plans import anomaly, dataset, documents, findings, forms


def table(folder, name):
    rows = duckdb.sql(f"select * from '{folder}/{name}.parquet'")
    return [dict(zip(rows.columns, r)) for r in rows.fetchall()]


def number(text, last=False):
    runs = re.findall("[0-9]+", text or "")
    return int(runs[-1 if last else 0]) if runs else None


def test_training_table_joins_records_with_their_labels(spark, odd_dir):
    assigned = {r["report_id"]: r["label_list"] for r in dataset.latest_label_assignment(spark, odd_dir).collect()}
    codes = {r["code"] for r in table(odd_dir, "taxonomy")}
    want = {}
    for r in table(odd_dir, "structured_reports"):
        written = (r["report_id"] or "").strip()
        if r["corrupt_record"] is not None or (written and number(written) is None):
            continue
        key = number(written) if written else number(r["source_file"].rsplit("/", 1)[-1].rsplit(".", 1)[0], last=True)
        want[r["source_file"]] = key, assigned.get(key), {k for k, v in dict(r["flags"] or {}).items() if v}, (r["excerpts"] or {}).get("comments") or ""
    rows = dataset.build_training_dataset(spark, odd_dir).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        key, labels, flags, comments = want[r["source_file"]]
        assert (r["report_id"], r["label_list"], r["comments"]) == (key, labels, comments)
        assert {c[6:] for c in r.asDict() if c.startswith("flag__") and r[c]} == flags
        assert {c: r[c] for c in codes} == {c: int(c in (labels or [])) for c in codes}


def test_merged_findings_of_each_report(spark, odd_dir):
    described = {}
    for r in sorted(table(odd_dir, "taxonomy"), key=lambda r: r["position"]):
        described.setdefault(r["code"], (r["issue"], r["action"]))
    scores = {}
    for r in table(odd_dir, "label_scores"):
        if number(r["report_id"]) is not None:
            scores.setdefault(number(r["report_id"]), []).append(r)
    kept = {}
    def offer(report, code, issue, action, category, order):
        key = report, code or "", issue or ""
        kept[key] = min(kept.get(key, (("~",), None)), (order, (action, category)), key=lambda x: x[0])
    for report, rows in scores.items():
        latest = max(r["scored_at"] for r in rows)
        for r in rows:
            p = r["probability"]
            if r["scored_at"] == latest and p is not None and not math.isnan(p) and p >= 0.5:
                issue, action = described.get(r["label_code"], (None, None))
                offer(report, r["label_code"], issue, action, None, ("ml", -round(p, 3), 0, ""))
    for r in documents.text_rule_findings(spark, odd_dir).collect():
        if number(r["report_id"]) in scores:
            code = re.sub("[^A-Z0-9]+", "_", r["issue"].upper())
            offer(number(r["report_id"]), code, r["issue"], r["action_request"], r["category"], ("rules", -1.0, r["rule_order"], r["path"]))
    rows = findings.hybrid_report_findings(spark, odd_dir).collect()
    found = {(r["report_id"], r["label_code"] or "", r["issue"] or ""): (r["source"], r["confidence"], r["action_request"], r["category"]) for r in rows}
    assert len(found) == len(rows) and found.keys() == kept.keys()
    for key, (source, confidence, *rest) in found.items():
        order, payload = kept[key]
        assert (source, tuple(rest)) == (order[0], payload) and confidence == pytest.approx(-order[1], abs=1e-9)
    exported = {r["report_id"]: r["rows_written"] for r in findings.export_findings_per_report(spark, odd_dir).collect()}
    audited = {int(r["report_id"]) for r in documents.extract_report_ids(spark, odd_dir).collect() if re.fullmatch("[0-9]+", r["report_id"] or "")}
    assert exported == {k: sum(key[0] == k for key in found) for k in audited | {key[0] for key in found}}


def test_clean_lines_are_anomalies_above_the_cutoff_only(spark):
    kind = "array<struct<rule_order:int,category:string,issue:string,action_request:string>>"
    broken = [(1, "Attributes", "short", "fix"), (2, "Attributes", "blank", "fill")]
    rows = spark.createDataFrame([("a", 0, 0.9, []), ("a", 1, 0.5, []), ("a", 2, None, []), ("b", 0, 0.9, broken), ("b", 1, 0.1, broken[:1])],
                                 f"source_file string, row_index long, sloppiness_score double, findings {kind}")
    found = {(r["source_file"], r["row_index"], r["category"], r["rule_order"], r["sloppiness_score"]) for r in anomaly.scored_findings(rows, 0.5).collect()}
    assert found == {("a", 0, "Anomaly", None, 0.9), ("b", 0, "Attributes", 1, 0.9), ("b", 0, "Attributes", 2, 0.9), ("b", 1, "Attributes", 1, 0.1)}


def test_row_findings_of_both_forms_stand_in_one_table(spark, odd_dir):
    columns = ["report_id", "source_file", "row_index", "rule_order", "issue"]
    both = forms.combine_row_findings(spark, odd_dir)
    assert both.columns[0] == "report_id"
    for kind, job in (("quote_stub", forms.score_quote_forms), ("service_report", forms.score_service_forms)):
        part, alone = both.where(F.col("form_type") == kind).select(columns), job(spark, odd_dir).select(columns)
        assert part.count() == alone.count() > 0 and part.exceptAll(alone).count() == 0


def test_inputs_are_counted(spark, odd_dir):
    found = {r["table_name"]: tuple(r)[1:] for r in dataset.input_counts(spark, odd_dir).collect()}
    for name, key in dataset.INPUT_TABLES:
        rows = table(odd_dir, name)
        assert found[name] == (len(rows), len({r[key] for r in rows}), len({repr(r) for r in rows}))
