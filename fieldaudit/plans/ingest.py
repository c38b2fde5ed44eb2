"""From the raw input files of the audit tools to the tables that every other job reads."""

from __future__ import annotations

import functools
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.operators import labels as L
from fieldaudit.operators import validation as V
from fieldaudit.runtime import materialize
from fieldaudit.sources import files as S


def scan_records(spark: SparkSession, single: str, bundled: str) -> DataFrame:
    """Records of single and of bundled JSON files; one of the two folders may be missing."""
    found, missing = [], None
    for scan in (lambda: S.scan_structured(spark, single), lambda: S.parse_records(S.scan_bundles(spark, bundled))):
        try:
            found.append(scan())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = error
    if not found:
        raise missing
    return functools.reduce(DataFrame.unionByName, found)


def ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load ``folder`` into tables under ``out`` and report what each file held.

    ``folder`` has the folders ``quotes`` and ``forms`` (CSV), ``structured``
    (one JSON object per file) or ``structured_bundles`` (many such files in one,
    which storage lists and opens faster), ``labels`` (text) and, if any job wrote
    findings about quote files, ``findings`` (CSV, with the quote file's name as
    ``source_file``). ``out`` gets one Parquet table for each, named as the other jobs expect them, and a quarantine of
    the JSON files without a record, with their raw content.

    One row per file with any content: ``kind``, ``source_file``, ``n_rows``, ``n_rejected``
    (JSON files without a record) and ``n_findings`` (quote files only).
    """
    at = lambda name: os.path.join(folder, name)
    table = lambda rows, name: materialize(rows, os.path.join(out, f"{name}.parquet"))
    quotes = table(S.scan_forms(spark, at("quotes"), list(V.QUOTE_RULES.fields)), "quote_lines")
    service = table(S.scan_forms(spark, at("forms"), list(V.SERVICE_RULES.fields)), "service_forms")
    records = table(scan_records(spark, at("structured"), at("structured_bundles")), "structured_reports")
    lines = table(S.scan_label_lines(spark, at("labels")), "label_lines")
    findings = table(S.scan_findings(spark, at("findings")), "findings")
    unreadable = F.col("corrupt_record").isNotNull()
    table(records.where(unreadable).select("source_file", "corrupt_record"), "structured_quarantine")

    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    count = lambda rows, name: rows.groupBy("source_file").agg(F.count("*").alias(name))
    per_label_file = lines.select(F.col("file").alias("source_file")).distinct().join(
        count(L.parse_label_lines(lines).withColumnRenamed("file", "source_file"), "n_rows"), "source_file", "left")
    found = {"quote": count(quotes, "n_rows").join(count(findings, "n_findings"), "source_file", "left"),
             "service": count(service, "n_rows"), "labels": per_label_file,
             "structured": records.select("source_file", (~unreadable).cast("long").alias("n_rows"), unreadable.cast("long").alias("n_rejected"))}
    report = [rows.select(F.lit(kind).alias("kind"), "source_file", F.coalesce("n_rows", zero).alias("n_rows"),
                          (F.col("n_rejected") if kind == "structured" else zero).alias("n_rejected"),
                          (F.coalesce("n_findings", zero) if kind == "quote" else none).alias("n_findings"))
              for kind, rows in found.items()]
    return functools.reduce(DataFrame.unionByName, report)
