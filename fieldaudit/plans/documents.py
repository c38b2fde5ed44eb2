"""Report-document jobs: audit decoded texts into records, findings and quote lines.

The document table is the largest input by bytes. Each job reads it once,
keeps one current copy per path (one shuffle on ``path``), and evaluates all
regular expressions in a single projection. The full audit writes that
projection once and derives the structured records, findings and drafted
quote lines from the written table, so the texts are scanned and matched
only once per run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.functions import text as T
from fieldaudit.functions.patterns import EXCERPT_CHARS
from fieldaudit.operators import documents as D
from fieldaudit.operators import extraction as X
from fieldaudit.operators import merge as M
from fieldaudit.operators import validation as V
from fieldaudit.runtime import load, materialize, run_dir

#: What tells the copies of a path apart once their texts are gone.
COPY_MARKS = ("path", "received_at", "decode_error", "text_digest", "reason")


def report_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "report_texts")


def document_fields(spark: SparkSession, tables_dir: str, keep=("path",)) -> DataFrame:
    """Extracted fields of every auditable document (current copy, non-blank text)."""
    return X.extract_fields(D.auditable(report_texts(spark, tables_dir)), keep=keep)


def short_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like :func:`document_fields`, without the comments and attributes sections.

    Every copy is extracted where it lies and written as a short row; the
    current copy of each path is picked from those, so texts are never shuffled.
    """
    docs, out = report_texts(spark, tables_dir), run_dir(spark, "document_fields")
    copies = X.extract_fields(D.with_copy_marks(docs), keep=COPY_MARKS).drop("comments", "attributes")
    picked = D.pick_current(materialize(copies, os.path.join(out, "copies")), docs)
    return materialize(picked, os.path.join(out, "current")).where("reason is null")


# ---------------------------------------------------------------- extraction views

def extract_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report number per document and whether it came from the text or the file name."""
    return document_fields(spark, tables_dir).select(
        "path", "report_id", F.col("id_source").alias("source"))


def extract_visit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival, departure and total working time as clock strings."""
    return document_fields(spark, tables_dir).select(
        "path", "arrival", "departure", "total_time_spent",
        X.hours_missing(F.col("total_time_spent")).alias("hours_missing"))


def extract_report_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes and comments sections and whether the attributes were filled in."""
    return document_fields(spark, tables_dir).select(
        "path", "attributes", "comments", "attributes_filled")


def text_cue_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four problem cues of each document."""
    return document_fields(spark, tables_dir).select("path", *X.FLAG_KEYS)


def extract_structured_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One structured record per document; writes the records table keyed by path."""
    records = X.structured_records(document_fields(spark, tables_dir))
    return materialize(records, run_dir(spark, "structured_records"))


def draft_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines implied by each document's cues."""
    return X.draft_quote_lines(document_fields(spark, tables_dir))


def score_drafted_lines(lines: DataFrame) -> DataFrame:
    checks = V.rule_checks(V.QUOTE_RULES, lines.columns)
    return V.validate_rows(lines, checks, ["path", "report_id", "row_index"])


def score_drafted_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-rule findings of the drafted lines; writes the combined row findings."""
    out = score_drafted_lines(X.draft_quote_lines(document_fields(spark, tables_dir)))
    out = out.select("report_id", "path", "row_index", "rule_order", "category", "issue",
                     "action_request")
    written = materialize(out, run_dir(spark, "drafted_line_findings"))
    return written.select("path", "report_id", "row_index", "rule_order", "category", "issue",
                          "action_request")


# ---------------------------------------------------------------- the audit

def audit_documents(docs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Full text audit of a document table, written under ``out_dir``.

    Every copy is extracted where it lies and written as a short row
    (``copies``, with comments and attributes cut to excerpts); the current
    copy of each path is picked from those, so texts are never shuffled. From
    the picked ``fields`` come ``records``, ``findings``, ``quote_lines`` and
    ``quarantine``. Returns each written table. Fails when the input has no row.
    """
    if docs.isEmpty():
        raise ValueError("report document table is empty")
    write = lambda rows, name: materialize(rows, os.path.join(out_dir, name))
    excerpts = {c: F.substring(c, 1, EXCERPT_CHARS) for c in ("comments", "attributes")}
    copies = write(X.extract_fields(D.with_copy_marks(docs), keep=COPY_MARKS).withColumns(excerpts), "copies")
    picked = write(D.pick_current(copies, docs), "fields")
    fields = picked.where("reason is null")
    return {"fields": fields, "records": write(X.structured_records(fields), "records"),
            "findings": write(X.text_findings(fields, keep=("path", "report_id", "received_at")), "findings"),
            "quote_lines": write(X.draft_quote_lines(fields), "quote_lines"),
            "quarantine": write(picked.where("reason is not null").select("path", "reason", "decode_error", "received_at"), "quarantine")}


def audit_report_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-rule findings of every auditable document (writes all audit outputs)."""
    out = audit_documents(report_texts(spark, tables_dir), run_dir(spark, "report_audit"))
    return out["findings"].select("path", "report_id", "rule_order", "category", "issue",
                                  "action_request")


def text_rule_findings(spark: SparkSession, tables_dir: str, fields: DataFrame | None = None) -> DataFrame:
    """Findings of the five text rules, without the audit's other outputs.

    ``fields``: the :func:`short_fields` of these tables, where a job has them already.
    """
    return X.text_findings(short_fields(spark, tables_dir) if fields is None else fields)


def quarantine_undecodable_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that cannot be audited; writes the quarantine table."""
    out = D.quarantined(report_texts(spark, tables_dir))
    return materialize(out, run_dir(spark, "quarantine"))


def rule_findings_by_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each text rule fires, in rows and in documents."""
    fields = document_fields(spark, tables_dir)
    findings = X.text_findings(fields)
    n_audited = fields.count()
    return (findings.groupBy("category", "issue")
                    .agg(F.count(F.lit(1)).alias("n_findings"),
                         F.countDistinct("path").alias("n_documents"))
                    .select("category", "issue", "n_findings", "n_documents",
                            (F.col("n_documents") / F.lit(float(n_audited))).alias("share")))


def tag_rule_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-rule findings tagged for merging with model findings."""
    return M.tag_rule_rows(text_rule_findings(spark, tables_dir))


# ---------------------------------------------------------------- intake

def duplicate_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers claimed by two or more documents, with their arrival span."""
    docs = report_texts(spark, tables_dir)
    ids = (X.extract_fields(D.auditable(docs)).select("path", "report_id")
           .where(F.col("report_id").isNotNull()))
    span = docs.groupBy("path").agg(F.min("received_at").alias("first_received"),
                                     F.max("received_at").alias("last_received"))
    return (ids.join(span, "path")
               .groupBy("report_id")
               .agg(F.count(F.lit(1)).alias("n_paths"),
                    F.min("first_received").alias("first_received"),
                    F.max("last_received").alias("last_received"))
               .where(F.col("n_paths") >= 2))


def daily_intake_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents received per UTC day, with how many could not be decoded."""
    docs = report_texts(spark, tables_dir).dropDuplicates()
    return (docs.groupBy(D.utc_day("received_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.countDistinct("path").alias("n_paths"),
                     F.count_if(T.is_blank("text")).alias("n_undecodable")))
