"""Training-table jobs: structured records + current human labels → one flat table.

Shuffles: the label assignment groups label lines by report id, and the
training table joins records with it on report id (adaptive execution picks
broadcast or sort-merge from measured sizes). Code and flag columns are
widened from the small, fixed taxonomy and from the handful of flag keys;
only those names are collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldaudit.operators import labels as L
from fieldaudit.operators import records as R
from fieldaudit.operators import taxonomy as TX
from fieldaudit.runtime import load, materialize, run_dir


# ---------------------------------------------------------------- records

def structured_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "structured_reports")


def scan_structured_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and numeric id of every structured file; writes the rejects with raw content."""
    scanned = R.scan_records(structured_reports(spark, tables_dir))
    out = run_dir(spark, "structured_scan")
    materialize(R.rejected_records(structured_reports(spark, tables_dir)),
                os.path.join(out, "quarantine"))
    return scanned.select("source_file", "status", "report_id_num")


def normalize_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric report ids of readable records, and which ids are rejected."""
    scanned = R.scan_records(structured_reports(spark, tables_dir)) \
        .where(F.col("status") != "corrupt")
    return scanned.select("source_file", F.col("report_id").alias("raw_id"),
                          F.col("report_id_num").alias("report_id"),
                          (F.col("status") == "no_id").alias("rejected"))


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.accepted_records(structured_reports(spark, tables_dir))


def flatten_structured_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with excerpts lifted and one boolean column per flag key."""
    recs = accepted(spark, tables_dir)
    return R.flatten_records(recs, R.flag_keys(recs))


def report_flag_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each flag key is present and true across readable records."""
    recs = structured_reports(spark, tables_dir).where(F.col("corrupt_record").isNull())
    n_records = recs.count()
    per_key = (recs.select(F.explode("flags").alias("flag_key", "value"))
                   .groupBy("flag_key")
                   .agg(F.count(F.lit(1)).alias("n_present"),
                        F.count_if(F.col("value")).alias("n_true")))
    return per_key.select("flag_key", "n_present", "n_true",
                          (F.lit(n_records) - F.col("n_present")).alias("n_absent"))


def model_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text the classifier reads for each accepted record."""
    flat = flatten_structured_reports(spark, tables_dir)
    return flat.select("source_file", "report_id",
                       R.model_text("comments", "attributes_excerpt").alias("text"))


# ---------------------------------------------------------------- labels

def label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "label_lines")


def parse_label_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per label data line with a numeric id and its ordered codes."""
    return L.parse_label_lines(label_lines(spark, tables_dir))


def latest_label_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled report's current label list, the last one written."""
    return L.latest_assignment(parse_label_files(spark, tables_dir))


def taxonomy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One description per complaint code: its lowest-position taxonomy row."""
    return TX.codes(load(spark, tables_dir, "taxonomy"))


def multi_hot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 column per taxonomy code for each labelled report, plus unknown-code count."""
    codes = TX.code_list(load(spark, tables_dir, "taxonomy"))
    assigned = latest_label_assignment(spark, tables_dir)
    return assigned.select("report_id", *TX.multi_hot_columns("label_list", codes),
                           TX.unknown_count("label_list", codes).alias("n_unknown"))


# ---------------------------------------------------------------- training table

def training_table(records: DataFrame, lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Flat training table: accepted records ⋈ current labels, one int column per code."""
    accepted_recs = R.accepted_records(records)
    flat = R.flatten_records(accepted_recs, R.flag_keys(accepted_recs))
    assigned = L.latest_assignment(L.parse_label_lines(lines)).select("report_id", "label_list")
    codes = TX.code_list(taxonomy)
    joined = flat.join(assigned, "report_id", "left")
    flag_cols = [c for c in flat.columns if c.startswith("flag__")]
    return joined.select(
        "report_id", "source_file", "arrival", "departure", "total_time_spent",
        "attributes_filled", "comments", "attributes_excerpt", *flag_cols, "label_list",
        *TX.multi_hot_columns("label_list", codes))


def training_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_table(structured_reports(spark, tables_dir), label_lines(spark, tables_dir),
                          load(spark, tables_dir, "taxonomy"))


def build_training_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training table with its quarantine and coverage report; fail without records."""
    records = structured_reports(spark, tables_dir)
    out = run_dir(spark, "training_dataset")
    materialize(R.rejected_records(records), os.path.join(out, "quarantine"))
    table = materialize(training_inputs(spark, tables_dir), os.path.join(out, "table"))
    if table.isEmpty():
        raise ValueError("no structured record was accepted")
    materialize(label_coverage(spark, tables_dir), os.path.join(out, "coverage"))
    materialize(orphan_report_ids(spark, tables_dir), os.path.join(out, "orphans"))
    return table


def label_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives per complaint code in the training table, zeros included."""
    table = training_inputs(spark, tables_dir)
    tax = taxonomy_codes(spark, tables_dir)
    codes = TX.code_list(load(spark, tables_dir, "taxonomy"))
    sums = table.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in codes])
    long = sums.select("_n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("label_code"), F.col(c).alias("positives")) for c in codes])))
    return (long.join(F.broadcast(tax.select(F.col("code").alias("label_code"), "position")),
                      "label_code")
                .select("label_code", "position", "positives",
                        (F.col("positives") / F.col("_n")).alias("share")))


def detect_label_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-case columns of the training table and whether all their values are 0 or 1."""
    table = training_inputs(spark, tables_dir)
    return TX.label_column_report(table)


def trainable_labels(spark: SparkSession, tables_dir: str, min_positives: int = 1) -> DataFrame:
    """Label columns with enough positives over the whole table; fails when none remain."""
    table = training_inputs(spark, tables_dir)
    return TX.trainable(table, min_positives)


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with at least one positive label."""
    return TX.labelled(training_inputs(spark, tables_dir)).select(
        "source_file", "report_id", "n_labels")


def preview_labelled_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first k labelled rows by report id, for a sanity check."""
    rows = TX.labelled(training_inputs(spark, tables_dir))
    order = [F.col("report_id").asc_nulls_last(), F.col("source_file").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "source_file", "report_id", "n_labels", "label_list")


# ---------------------------------------------------------------- coverage

def _id_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null ids with whether each appears among records and among labels."""
    rec = accepted(spark, tables_dir).select("report_id").where(F.col("report_id").isNotNull()) \
        .distinct().withColumn("in_records", F.lit(True))
    lab = parse_label_files(spark, tables_dir).select("report_id") \
        .where(F.col("report_id").isNotNull()).distinct().withColumn("in_labels", F.lit(True))
    return rec.join(lab, "report_id", "full_outer").select(
        "report_id", F.coalesce("in_records", F.lit(False)).alias("in_records"),
        F.coalesce("in_labels", F.lit(False)).alias("in_labels"))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids among records, among labels, in both and on one side only."""
    s = _id_sides(spark, tables_dir)
    return s.agg(F.count_if("in_records").alias("n_record_ids"),
                 F.count_if("in_labels").alias("n_label_ids"),
                 F.count_if(F.col("in_records") & F.col("in_labels")).alias("n_both"),
                 F.count_if(~F.col("in_records")).alias("n_label_only"),
                 F.count_if(~F.col("in_labels")).alias("n_record_only"))


def matched_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with both an accepted record and a parsed label line."""
    return _id_sides(spark, tables_dir).where(F.col("in_records") & F.col("in_labels")) \
        .select("report_id")


def orphan_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found on exactly one side, marked 'label_only' or 'record_only'."""
    s = _id_sides(spark, tables_dir)
    return s.where(F.col("in_records") != F.col("in_labels")).select(
        "report_id", F.when(F.col("in_labels"), F.lit("label_only"))
                      .otherwise(F.lit("record_only")).alias("side"))


def sample_orphan_ids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k smallest orphan ids per side, and whether the side has more."""
    orphans = orphan_report_ids(spark, tables_dir)
    w = Window.partitionBy("side").orderBy("report_id")
    top = orphans.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    counts = orphans.groupBy("side").agg(F.count(F.lit(1)).alias("_n"))
    return (top.join(F.broadcast(counts), "side")
               .select("side", "rank", "report_id", (F.col("_n") > k).alias("has_more")))


# ---------------------------------------------------------------- inputs

INPUT_TABLES = (("report_texts", "path"), ("quote_lines", "source_file"),
                ("service_forms", "source_file"), ("structured_reports", "source_file"),
                ("label_lines", "file"))


def input_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and distinct rows of every input table; fails when one is empty."""
    parts = []
    for name, file_col in INPUT_TABLES:
        df = load(spark, tables_dir, name)
        comparable = [F.array_sort(F.map_entries(c)).alias(c) if str(t).startswith("map")
                      else F.col(c) for c, t in df.dtypes]
        n_distinct = df.select(*comparable).distinct().count()
        totals = df.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.countDistinct(file_col).alias("n_files")).first()
        parts.append((name, totals["n_rows"], totals["n_files"], n_distinct))
    empty = [p[0] for p in parts if p[1] == 0]
    if empty:
        raise ValueError(f"empty input tables: {', '.join(empty)}")
    return spark.createDataFrame(
        parts, "table_name string, n_rows bigint, n_files bigint, n_distinct_rows bigint")
