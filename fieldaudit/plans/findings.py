"""Hybrid findings: stored model scores merged with text-rule findings per report.

Shuffles: latest-run selection of the scores (aggregate + semi join on
report id), the semi join of rule findings with scored reports, and the
grouped deduplication. The taxonomy is a fixed-size dimension and is
broadcast.
"""

from __future__ import annotations

import csv
import io
import itertools
import operator
import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from fieldaudit.functions import text as T
from fieldaudit.operators import merge as M
from fieldaudit.operators import scores as S
from fieldaudit.operators import taxonomy as TX
from fieldaudit.plans import documents as PD
from fieldaudit.plans import forms as PF
from fieldaudit.runtime import load, materialize, run_dir


def label_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "label_scores")


def latest_label_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored report, the per-label probabilities of its latest scoring run."""
    return S.latest_scores(label_scores(spark, tables_dir))


def _taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.codes(load(spark, tables_dir, "taxonomy"))


def threshold_label_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Predicted findings from the latest scores at or above the threshold."""
    return S.thresholded(latest_label_scores(spark, tables_dir), _taxonomy(spark, tables_dir),
                         threshold)


def scored_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report the model scored, before any threshold."""
    return (label_scores(spark, tables_dir)
            .select(T.first_digit_run("report_id").alias("report_id"))
            .where(F.col("report_id").isNotNull()).distinct())


def pair_findings_with_scored(spark: SparkSession, tables_dir: str, fields: DataFrame | None = None) -> DataFrame:
    """Text-rule findings of scored reports only, as the merge sees them."""
    tagged = M.tag_rule_rows(PD.text_rule_findings(spark, tables_dir, fields))
    return M.pair_with_scored(tagged, scored_report_ids(spark, tables_dir)).select(
        "report_id", "path", "rule_order", "label_code", "category", "issue",
        "action_request", "confidence")


def union_findings(spark: SparkSession, tables_dir: str, fields: DataFrame | None = None) -> DataFrame:
    """Paired rule rows and thresholded model rows stacked into one table."""
    rules = pair_findings_with_scored(spark, tables_dir, fields).withColumn("source", F.lit("rules"))
    return M.union_rows(rules, threshold_label_scores(spark, tables_dir))


def dedupe_findings(spark: SparkSession, tables_dir: str, fields: DataFrame | None = None) -> DataFrame:
    """One row per report, code and issue, preferring model rows."""
    return M.dedupe(union_findings(spark, tables_dir, fields))


def merged_findings(spark: SparkSession, tables_dir: str, fields: DataFrame | None = None) -> DataFrame:
    """The deduplicated findings; ``fields`` spares a job that has the documents' short fields their extraction."""
    return dedupe_findings(spark, tables_dir, fields)


HYBRID_COLUMNS = ["report_id", "source", "label_code", "issue", "action_request", "category",
                  "confidence"]


def hybrid_report_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is wrong with each report and how to fix it; writes the merged table in display order."""
    ranked = M.rank(merged_findings(spark, tables_dir))
    out = ranked.select(*HYBRID_COLUMNS, "rank").repartition("report_id") \
        .sortWithinPartitions("report_id", "rank")
    written = materialize(out, run_dir(spark, "hybrid_findings"))
    return written.select(*HYBRID_COLUMNS)


def rank_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display rank of every merged finding within its report."""
    return M.rank(merged_findings(spark, tables_dir)).select(
        "report_id", "rank", "source", "label_code", "issue", "confidence")


def report_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: rule and model finding counts, top model confidence, categories hit."""
    merged = merged_findings(spark, tables_dir)
    is_ml = F.col("source") == "ml"
    return merged.groupBy("report_id").agg(
        F.count_if(F.col("source") == "rules").alias("n_rules"),
        F.count_if(is_ml).alias("n_model"),
        F.count(F.lit(1)).alias("n_total"),
        F.max(F.when(is_ml, F.col("confidence"))).alias("max_model_confidence"),
        F.array_sort(F.collect_set("category")).alias("categories"))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports flagged per label at thresholds 0.40 to 0.70."""
    return S.sweep(latest_label_scores(spark, tables_dir))


def approx_label_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each label's latest probabilities."""
    return S.quantiles(latest_label_scores(spark, tables_dir))


def merge_all(text_rows: DataFrame, form_rows: DataFrame, model_rows: DataFrame) -> DataFrame:
    """One row per report, code and issue out of text-rule, form-rule and model findings.

    Model rows win over rule rows, then higher confidence. ``n_form_rows``
    counts the form rows with the finding, whichever row wins. The grouped
    ``min_by`` combines before the shuffle, so a busy report stays small.
    """
    cols = ["report_id", "source", "label_code", "issue", "category", "action_request", "confidence", "rule_order"]
    rows = text_rows.withColumn("on_form", F.lit(0)).unionByName(form_rows.withColumn("on_form", F.lit(1))) \
        .select(*cols, "on_form") \
        .unionByName(model_rows.select(*[c for c in cols if c in model_rows.columns], F.lit(0).alias("on_form")),
                     allowMissingColumns=True)
    rows = rows.where("report_id is not null").withColumns({c: F.coalesce(c, F.lit("")) for c in ("label_code", "issue")})
    first = F.struct("source", -F.col("confidence"), "rule_order", "category", "action_request")
    return (rows.groupBy("report_id", "label_code", "issue")
                .agg(F.min_by(F.struct("source", "category", "action_request", "confidence", "rule_order"), first).alias("kept"),
                     F.sum("on_form").alias("n_form_rows"))
                .select("report_id", "label_code", "issue", "kept.*", "n_form_rows"))


def complete_report_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything wrong with a report, from its text, its forms and the model; written in display order."""
    number = lambda rows, c: rows.withColumn("report_id", T.first_digit_run(c))
    text_rows = number(M.tag_rule_rows(PD.text_rule_findings(spark, tables_dir)), "report_id")
    forms = [PF.score_rows(f, r).withColumn("path", F.col("source_file")) for f, r in (
        (PF.quote_forms(spark, tables_dir), PF.V.QUOTE_RULES), (PF.service_forms(spark, tables_dir), PF.V.SERVICE_RULES))]
    form_rows = number(M.tag_rule_rows(forms[0].unionByName(forms[1])), T.file_name("path"))
    merged = merge_all(text_rows, form_rows, threshold_label_scores(spark, tables_dir))
    out = merged.repartition("report_id").sortWithinPartitions(
        "report_id", "source", F.desc("confidence"), "rule_order", "label_code", "issue")
    return materialize(out, run_dir(spark, "complete_findings")).select(
        "report_id", "label_code", "issue", "source", "category", "action_request", "confidence", "n_form_rows")


# ---------------------------------------------------------------- per-report export

EXPORT_SCHEMA = ST.StructType([ST.StructField("report_id", ST.LongType()),
                               ST.StructField("rows_written", ST.LongType())])
#: Reports that a task exports before it passes their counts on.
REPORTS_PER_BATCH = 10_000


def _export_writer(folder: str):
    """A function that writes one headered CSV to ``folder`` per report of its sorted rows.

    Uses the Arrow file-system layer, so ``folder`` may be a local path or a
    cluster URI (hdfs://, s3://, ...).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pafs.FileSystem.from_uri(folder) if "://" in folder \
            else (pafs.LocalFileSystem(), folder)
        filesystem.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = itertools.groupby(rows, operator.itemgetter("report_id"))
        while written := [(rid, write_one(filesystem, f"{base}/findings_{rid}.csv", group))
                          for rid, group in itertools.islice(reports, REPORTS_PER_BATCH)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*written)], EXPORT_SCHEMA.names)

    def write_one(filesystem: pafs.FileSystem, path: str, group: Iterator[dict]) -> int:
        body = io.StringIO()
        lines = csv.writer(body, lineterminator="\n")
        lines.writerow(HYBRID_COLUMNS)
        found = [[row[c] for c in HYBRID_COLUMNS] for row in group if row["source"] is not None]
        lines.writerows(found)
        with filesystem.open_output_stream(path) as out:
            out.write(body.getvalue().encode("utf-8"))
        return len(found)
    return write


def export_findings_per_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged findings as Parquet plus one CSV per audited report.

    Reports are every digit-only report number among audited documents plus
    every report with a finding; a report without findings gets a header-only
    file. Each task walks over its reports in order and holds one report's
    deduplicated findings (a handful of rows) at a time. The documents' texts
    are read once, for the findings and the report numbers together.
    """
    out = run_dir(spark, "findings_export")
    fields = PD.short_fields(spark, tables_dir)
    ranked = M.rank(merged_findings(spark, tables_dir, fields)).select(*HYBRID_COLUMNS, "rank")
    ranked = materialize(ranked, os.path.join(out, "merged"))
    audited = (fields.select("report_id")
               .where(F.col("report_id").rlike("^[0-9]+$"))
               .select(F.col("report_id").try_cast("long").alias("report_id"))
               .where(F.col("report_id").isNotNull()))
    reports = audited.unionByName(ranked.select("report_id")).distinct()
    rows = reports.join(ranked, "report_id", "left").repartition("report_id").sortWithinPartitions("report_id", "rank")
    written = rows.mapInArrow(_export_writer(os.path.join(out, "csv")), EXPORT_SCHEMA)
    return materialize(written, os.path.join(out, "counts"))
