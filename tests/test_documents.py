"""Text extraction and rules on invented report texts, and properties that hold for any document."""

import datetime as dt

import pandas as pd

from fieldaudit.operators import documents as D
from fieldaudit.operators import extraction as X
from fieldaudit.plans import documents as PD

SCHEMA = "path string, text string, decode_error string, received_at timestamp, size_bytes long"
T0 = dt.datetime(2025, 1, 1, 8, 0)


def _fields(spark, docs):
    df = spark.createDataFrame(docs, SCHEMA)
    return {r["path"]: r for r in X.extract_fields(D.auditable(df)).collect()}


def test_extraction_cases(spark):
    # invented report texts for the test
    long_comments = "Comments: pump leak inspected " + "x" * 420 + " seal replaced\nSignature"
    docs = [
        ("in/a_b_77_c.pdf", "Arrival: 8:05\nWorking hours 00:00\nAttributes: 230 V\nSignature", None, T0, 1),
        ("in/a.pdf", "Arrival 3 May 08:05\nAttributes: v a l\nRecord data on run log: final", None, T0, 1),
        ("in/svc_visit_5_v1.pdf", "Service report #123\nFuel polisher pump leaking\n" + long_comments,
         None, T0, 1),
        ("in/x_y_1.pdf", "Attributes: [°C]\nExecuted maintenance\nfuel level indicator not ok",
         None, T0, 1),
        ("in/blank.pdf", " \f ", None, T0, 1),
        ("in/fail.pdf", None, "bad xref", T0, 1),
    ]
    f = _fields(spark, docs)
    assert set(f) == {"in/a_b_77_c.pdf", "in/a.pdf", "in/svc_visit_5_v1.pdf", "in/x_y_1.pdf"}
    assert f["in/a_b_77_c.pdf"]["report_id"] == "77" and f["in/a.pdf"]["report_id"] is None
    assert f["in/svc_visit_5_v1.pdf"]["report_id"] == "123"
    assert f["in/a_b_77_c.pdf"]["arrival"] == "8:05" and f["in/a.pdf"]["arrival"] is None
    assert f["in/a_b_77_c.pdf"]["attributes_filled"] is True
    assert f["in/a.pdf"]["attributes_filled"] is False and f["in/x_y_1.pdf"]["attributes_filled"] is False
    assert f["in/a.pdf"]["run_log_incomplete"] is True
    leak = f["in/svc_visit_5_v1.pdf"]
    assert leak["fuel_polisher_pump_leak"] and leak["leak_remedied"]
    rules = {(r["path"], r["rule_order"]) for r in
             X.text_findings(X.extract_fields(D.auditable(spark.createDataFrame(docs, SCHEMA)))).collect()}
    assert ("in/svc_visit_5_v1.pdf", 3) not in rules
    assert ("in/x_y_1.pdf", 4) in rules and ("in/a_b_77_c.pdf", 1) in rules


def test_latest_copy_and_quarantine(spark):
    docs = [("p.pdf", "Working hours 01:00", None, T0, 1),
            ("p.pdf", None, "decoder crashed", T0 + dt.timedelta(days=1), 1),
            ("q.pdf", "Working hours 0:00", None, T0, 1),
            ("q.pdf", "Working hours 0:00", None, T0, 1)]
    df = spark.createDataFrame(docs, SCHEMA)
    quarantine = D.quarantined(df).collect()
    assert [(r["path"], r["reason"], r["decode_error"]) for r in quarantine] == \
        [("p.pdf", "decode_failed", "decoder crashed")]
    assert [r["path"] for r in D.auditable(df).collect()] == ["q.pdf"]


def test_draft_lines_have_null_fields(spark):
    docs = [("d_e_9.pdf", "repair advice given\nfuel level indicator fault", None, T0, 1)]
    fields = X.extract_fields(D.auditable(spark.createDataFrame(docs, SCHEMA)))
    lines = X.draft_quote_lines(fields).orderBy("row_index").collect()
    assert [(r["row_index"], r["repair_advice"]) for r in lines] == [
        (0, "Fuel polisher pump repair/replacement"), (1, "Fuel level indicator replacement")]
    assert all(r["quantity"] is None and r["material_code"] is None for r in lines)
    scored = PD.score_drafted_lines(X.draft_quote_lines(fields)).collect()
    assert sorted(r["rule_order"] for r in scored) == [2, 2, 3, 3, 4, 4, 5, 5]


def test_extracted_fields_come_from_their_text(spark, odd_dir):
    texts = {}
    for path, text in pd.read_parquet(f"{odd_dir}/report_texts.parquet", columns=["path", "text"]).itertuples(index=False):
        texts.setdefault(path, []).append(text or "")
    rows = PD.document_fields(spark, odd_dir).collect()
    assert len({r["path"] for r in rows}) == len(rows) > 0
    for r in rows:
        whole = "\n".join(texts[r["path"]])
        for name in ("arrival", "departure", "total_time_spent", "attributes", "comments"):
            assert (r[name] or "") in whole, (r["path"], name)
        for flag, word in (("fuel_polisher_pump_leak", "leak"), ("fuel_level_indicator_issue", "indicator"),
                           ("run_log_incomplete", "run log")):
            assert not r[flag] or word in whole.lower(), (r["path"], flag)
    flagged = {r["path"] for r in rows if r["run_log_incomplete"]}
    findings = {r["path"] for r in PD.text_rule_findings(spark, odd_dir).collect() if r["rule_order"] == 5}
    assert findings == flagged


def test_audit_picks_the_same_copies_without_moving_texts(spark, odd_dir, tmp_path):
    # Copies that arrive together are made up for the test.
    rule = "Fuel level indicator fault"
    docs = [("a.pdf", "Attributes: 5 bar\nWorking hours 01:00", None, T0, 1), ("a.pdf", rule, None, T0, 1), ("a.pdf", rule, None, T0, 1),
            ("b.pdf", rule, None, T0, 1), ("b.pdf", None, "crashed", T0, 1), ("c.pdf", rule, None, T0 - dt.timedelta(days=1), 1),
            ("c.pdf", " ", None, T0, 1), ("d.pdf", None, None, T0, 1), ("d.pdf", "", None, T0, 1)]
    odd = spark.read.parquet(f"{odd_dir}/report_texts.parquet").select("path", "text", "decode_error", "received_at", "size_bytes")
    all_docs = odd.unionByName(spark.createDataFrame(docs, SCHEMA))
    out = PD.audit_documents(all_docs, str(tmp_path / "audit"))
    rows = lambda df, *columns: sorted(map(str, df.select(*columns).collect()))
    fields = X.extract_fields(D.auditable(all_docs))
    columns = ("path", "report_id", "rule_order", "category", "issue", "action_request")
    assert rows(out["findings"], *columns) == rows(X.text_findings(fields), *columns)
    assert rows(out["records"], "*") == rows(X.structured_records(fields), "*")
    assert rows(out["quote_lines"], "*") == rows(X.draft_quote_lines(fields), "*")
    assert rows(out["quarantine"], "*") == rows(D.quarantined(all_docs), "*")
    assert {r["path"]: r["reason"] for r in out["quarantine"].collect() if len(r["path"]) == 5} == {
        "b.pdf": "decode_failed", "c.pdf": "blank_text", "d.pdf": "blank_text"}
    record = {r["path"]: r for r in out["records"].collect()}["a.pdf"]
    assert record["flags"]["fuel_level_indicator_issue"] and len(record["excerpts"]["comments"]) <= 400


def test_text_findings_read_no_text_after_extraction(spark, small_dir):
    found = PD.text_rule_findings(spark, small_dir)
    assert not [f for f in found.inputFiles() if "report_texts" in f]
    assert found.exceptAll(X.text_findings(PD.document_fields(spark, small_dir))).count() == 0
