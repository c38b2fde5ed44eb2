"""Rule findings ∪ model findings → one deduplicated, ranked list per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.functions import text as T

#: Tasks over which the rows of one report number are spread when they are joined.
SHARES = 16

MERGED_COLUMNS = ["report_id", "source", "path", "rule_order", "category", "label_code",
                  "issue", "action_request", "confidence"]


def tag_rule_rows(findings: DataFrame) -> DataFrame:
    """Rule findings with source 'rules', confidence 1.0 and a code slugged from the issue."""
    return findings.select("path", "report_id", "rule_order", F.lit("rules").alias("source"),
                           T.slug("issue").alias("label_code"), "category", "issue",
                           "action_request", F.lit(1.0).alias("confidence"))


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows over ``SHARES`` tasks by their ``path``, so that no task gets all of a common report number."""
    return rows.withColumn("share", F.pmod(F.xxhash64("path"), F.lit(SHARES)).cast("int"))


def on_every_share(rows: DataFrame) -> DataFrame:
    """The few short rows that all shares of a report number need."""
    return rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))


def pair_with_scored(tagged: DataFrame, scored_ids: DataFrame) -> DataFrame:
    """Rule rows of reports the model scored; the report number is the first digit run.

    There are as many scored reports as reports, so both sides are shuffled:
    a broadcast would gather all their numbers on the driver.
    """
    rows = tagged.withColumn("report_id", T.first_digit_run("report_id")) \
        .where(F.col("report_id").isNotNull())
    return spread(rows).join(on_every_share(scored_ids).hint("merge"), ["report_id", "share"], "left_semi").drop("share")


def union_rows(rule_rows: DataFrame, model_rows: DataFrame) -> DataFrame:
    """All rule and model rows, matched by name; missing fields are null."""
    return (rule_rows.select(*[c for c in MERGED_COLUMNS if c in rule_rows.columns])
            .unionByName(model_rows.select(*[c for c in MERGED_COLUMNS if c in model_rows.columns]),
                         allowMissingColumns=True)
            .select(*MERGED_COLUMNS))


def dedupe(rows: DataFrame) -> DataFrame:
    """One row per (report, code, issue), nulls read as ''; counts the rows absorbed.

    The preferred row is 'ml' before 'rules', then higher confidence, lower
    rule_order, smaller path. A grouped ``min_by`` combines map-side, so a
    report that many documents share never gathers its rows in one task.
    """
    key_code = F.coalesce(F.col("label_code"), F.lit("")).alias("_k_code")
    key_issue = F.coalesce(F.col("issue"), F.lit("")).alias("_k_issue")
    order = F.struct(F.col("source"), (-F.col("confidence")).alias("neg_conf"),
                     F.col("rule_order"), F.col("path"))
    payload = F.struct(*[c for c in MERGED_COLUMNS if c != "report_id"])
    return (rows.groupBy("report_id", key_code, key_issue)
                .agg(F.min_by(payload, order).alias("kept"), F.count(F.lit(1)).alias("n_merged"))
                .select("report_id", "kept.*", "n_merged")
                .select(*MERGED_COLUMNS, "n_merged"))


def rank(merged: DataFrame) -> DataFrame:
    """Display order per report: model rows by falling confidence, then rule rows in rule order.

    After deduplication a report holds at most one row per code and issue, so
    each window partition is small even for the busiest report.
    """
    is_ml = F.col("source") == "ml"
    w = Window.partitionBy("report_id").orderBy(
        F.col("source").asc(), F.when(is_ml, -F.col("confidence")).asc_nulls_last(),
        F.when(is_ml, F.col("label_code")).asc_nulls_last(), F.col("rule_order").asc_nulls_last(),
        F.col("label_code").asc_nulls_last(), F.col("issue").asc_nulls_last())
    return merged.withColumn("rank", F.row_number().over(w).cast("int"))
