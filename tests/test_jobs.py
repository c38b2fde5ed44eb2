"""Whole jobs on the smallest tables: streaming equals batch, exports read back unchanged."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from fieldaudit.operators import documents as D
from fieldaudit.operators import extraction as X
from fieldaudit.plans import dataset as PDS
from fieldaudit.plans import documents as PD
from fieldaudit.plans import forms as PF
from fieldaudit.plans import roundtrips as RT
from fieldaudit.runtime import work_root
from fieldaudit.streaming import jobs as J


def test_stream_quote_validation_equals_batch(spark, small_dir):
    stream = J.stream_quote_validation(spark, small_dir)
    batch = PF.score_rows(PF.quote_forms(spark, small_dir), PF.V.QUOTE_RULES).drop("sloppiness_score")
    cols = batch.columns
    assert stream.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(stream.select(*cols)).count() == 0


def test_incremental_upsert_equals_batch(spark, small_dir):
    inc = J.incremental_findings_upsert(spark, small_dir, n_chunks=3)
    batch = PD.text_rule_findings(spark, small_dir)
    cols = batch.columns
    assert inc.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(inc.select(*cols)).count() == 0


def test_roundtrips(spark, small_dir):
    back = RT.structured_json_roundtrip(spark, small_dir)
    orig = X.structured_records(PD.document_fields(spark, small_dir))
    as_json = [F.to_json(F.struct(*orig.columns))]
    assert back.select(*as_json).exceptAll(orig.select(*as_json)).count() == 0
    csv = RT.export_training_csv(spark, small_dir)
    table = PDS.training_inputs(spark, small_dir).select(*csv.columns)
    assert csv.exceptAll(table).count() == 0 and table.exceptAll(csv).count() == 0


def test_arrival_files_follow_the_days(spark, tmp_path):
    day = F.timestamp_seconds(F.lit(1_700_000_000) + (F.col("id") % 3) * 86_400)
    J.land_by_day(spark.range(0, 300, 1, 4).withColumn("at", day), "at", str(tmp_path / "landing"))
    assert len(glob.glob(str(tmp_path / "landing" / "*" / "*.parquet"))) == 3


def test_daily_intake_keeps_no_texts(spark, tmp_path):
    # invented documents: one row twice, one blank text and one missing text
    at = dt.datetime(2026, 1, 1, 12)
    docs = [("a", "long report " * 50, None, at, 1), ("a", "long report " * 50, None, at, 1), ("b", " ", None, at, 1), ("b", None, "bad", at, 1), ("b", "", "bad", at, 1)]
    spark.createDataFrame(docs, "path string, text string, decode_error string, received_at timestamp, size_bytes long") \
        .write.parquet(str(tmp_path / "report_texts.parquet"))
    row = J.daily_intake_summary(spark, str(tmp_path)).first()
    assert (row["n_rows"], row["n_paths"], row["n_undecodable"]) == (4, 2, 3)
    logs = max(glob.glob(os.path.join(work_root(spark), "runs", "daily_intake-*", "rows")), key=os.path.getmtime)
    assert spark.read.parquet(logs).agg(F.max(F.length("text"))).first()[0] == 64


def test_a_batch_of_documents_is_read_once(spark, tmp_path):
    # documents made up for the test: a newer copy, a repeated one, a blank and a missing text
    at = lambda day: dt.datetime(2026, 1, day, 12)
    docs = [("a_b_71.pdf", "Service report 71", None, at(1), 1), ("a_b_71.pdf", "Service report 71 repair advice", None, at(2), 1),
            ("a_b_72.pdf", "Service report 72", None, at(1), 1), ("a_b_72.pdf", "Service report 72", None, at(1), 1),
            ("a_b_73.pdf", " ", None, at(1), 1), ("a_b_74.pdf", None, "bad", at(1), 1)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(docs, 2).map(counted),
                                  "path string, text string, decode_error string, received_at timestamp, size_bytes long")
    handle = J._audit_batch(str(tmp_path))
    handle(batch, 0)
    assert read.value == len(docs)
    handle(batch.where("path = 'a_b_72.pdf' or text = 'Service report 71'"), 1)  # the same copy again, and an older one
    rows = lambda table, *columns: sorted(tuple(r) for r in J.current_view(spark, str(tmp_path), table).select(*columns).collect())
    assert rows("copies", "path", "batch") == [(f"a_b_{i}.pdf", 0) for i in (71, 72, 73, 74)]
    assert rows("findings", "path", "rule_order") == [(f"a_b_{i}.pdf", rule) for i in (71, 72) for rule in (1, 2)]
    assert rows("records", "path", "report_id") == [("a_b_71.pdf", "71"), ("a_b_72.pdf", "72")]
    assert rows("quote_lines", "path", "report_id", "row_index") == [("a_b_71.pdf", "71", 0)]
    assert rows("quarantine", "path", "decode_error") == [("a_b_73.pdf", None), ("a_b_74.pdf", "bad")]


def test_days_are_a_range_that_storage_can_skip_by(spark, tmp_path):
    last = dt.date(2026, 3, 29)
    edges = [f"2026-03-{edge}Z" for edge in ("27T23:59:59.999999", "28T00:00:00", "29T23:59:59.999999", "30T00:00:00")]
    times = spark.createDataFrame([(edge,) for edge in edges], "received_at string")
    times.select(F.col("received_at").cast("timestamp")).write.parquet(str(tmp_path / "times"))
    found = spark.read.parquet(str(tmp_path / "times")).where(D.in_span("received_at", [last, last - dt.timedelta(days=1)]))
    assert {str(r[0]) for r in found.select(D.utc_day("received_at")).collect()} == {"2026-03-28", "2026-03-29"} and found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at" in plan


def test_stream_report_audit_equals_batch(spark, small_dir):
    stream, batch = J.stream_report_audit(spark, small_dir), PD.text_rule_findings(spark, small_dir)
    stream = stream.select(*batch.columns)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
