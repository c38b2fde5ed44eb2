"""Anomaly jobs: isolation-forest sloppiness scores for form rows.

A form row keeps its findings and defect features side by side, and its score
joins on the features, so rows that share a file and row number keep their own
scores. A forest is saved with its offset per form type; saved forests score
later rows against the history they were fitted on.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.functions import text as T
from fieldaudit.operators import anomaly as A
from fieldaudit.operators import forms as FO
from fieldaudit.operators import validation as V
from fieldaudit.plans import documents as PD
from fieldaudit.plans import forms as PF
from fieldaudit.runtime import materialize, run_dir

N_TREES = 200
SEED = 42
CONTAMINATION = 0.15
CUTOFF = 0.5
HISTORY_END = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

ANOMALY = ("Anomaly", "Potentially incomplete/inconsistent row",
           "Review this row; model flagged it as unusual compared to good history.")


def checked_rows(forms: DataFrame, rules: V.RuleSet, strict: bool = False) -> DataFrame:
    """One row per form row: its place, its ``findings`` and its defect features."""
    found = V.findings_array(V.rule_checks(rules, forms.columns))
    return forms.select("source_file", "row_index", found.alias("findings"),
                        *FO.defect_feature_columns(rules, forms.columns, strict))


def save_forest(rows: DataFrame, rules: V.RuleSet, model_dir: str) -> None:
    """Fit a forest on the features of ``rows`` and write it with its offset."""
    names = FO.feature_names(rules)
    vectors = materialize(A.distinct_vectors(rows, names), os.path.join(model_dir, f"{rules.form_type}_vectors"))
    nodes, psi = A.fit_forest(vectors, names, N_TREES, SEED)
    nodes = materialize(nodes, os.path.join(model_dir, f"{rules.form_type}_forest"))
    q = A.offset(A.score_vectors(nodes, vectors, names, psi), CONTAMINATION)
    rows.sparkSession.createDataFrame(
        [(rules.form_type, q, psi, N_TREES, SEED)],
        "form_type string, offset double, psi int, n_trees int, seed int") \
        .write.parquet(os.path.join(model_dir, f"{rules.form_type}_offset"))


def with_scores(rows: DataFrame, rules: V.RuleSet, model_dir: str, out_dir: str) -> DataFrame:
    """``rows`` with the ``sloppiness_score`` that the forest saved in ``model_dir`` gives them.

    The scores of the distinct vectors are written first, so that Spark knows
    their size when it chooses the join. Without history, scores are null.
    """
    spark, names = rows.sparkSession, FO.feature_names(rules)
    saved = spark.read.parquet(os.path.join(model_dir, f"{rules.form_type}_offset")).first()
    nodes = spark.read.parquet(os.path.join(model_dir, f"{rules.form_type}_forest"))
    scored = A.score_vectors(nodes, rows.select(*names).distinct(), names, saved["psi"])
    score = F.when(F.col("s").isNotNull(), F.greatest(F.lit(0.0), F.col("s") - F.lit(saved["offset"]).cast("double")))
    scores = materialize(scored.select(*names, score.alias("sloppiness_score")),
                         os.path.join(out_dir, f"{rules.form_type}_vector_scores"))
    return rows.join(scores, names)


def scored_findings(scored: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One row per finding with its row's score, and one per clean row that scores above the cutoff."""
    place = ["source_file", "row_index", "sloppiness_score"]
    category, issue, action = ANOMALY
    unusual = F.array(F.struct(F.lit(None).cast("int").alias("rule_order"), F.lit(category).alias("category"),
                               F.lit(issue).alias("issue"), F.lit(action).alias("action_request")))
    shown = F.when((F.size("findings") == 0) & (F.col("sloppiness_score") > cutoff), unusual).otherwise(F.col("findings"))
    return scored.select(*place, F.inline(shown)).select(
        "source_file", "row_index", "rule_order", "category", "issue", "action_request", "sloppiness_score")


def scored_quote_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Every quote line with findings and score, from a forest fitted on all of them."""
    out = run_dir(spark, "quote_anomaly")
    rows = materialize(checked_rows(PF.quote_forms(spark, tables_dir), V.QUOTE_RULES), os.path.join(out, "rows"))
    save_forest(rows, V.QUOTE_RULES, out)
    return with_scores(rows, V.QUOTE_RULES, out, out), out


def score_form_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sloppiness score of every quote line; writes the forest and the scored findings."""
    scored, out = scored_quote_lines(spark, tables_dir)
    materialize(scored_findings(scored.where(F.size("findings") > 0)), os.path.join(out, "findings"))
    return scored.select("source_file", "row_index", "sloppiness_score")


def anomaly_findings(spark: SparkSession, tables_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Lines that break no rule yet score above the cutoff."""
    scored, _ = scored_quote_lines(spark, tables_dir)
    return scored_findings(scored.where(F.size("findings") == 0), cutoff).drop("rule_order")


def score_forms_against_history(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Findings of new quote and service form rows, scored by forests fitted on earlier forms.

    A form is history when its report number has a document received before
    ``HISTORY_END``; all other forms are new.
    """
    out = run_dir(spark, "forms_against_history")
    received = PD.report_texts(spark, tables_dir).groupBy("path").agg(F.min("received_at").alias("received_at")) \
                 .where(F.col("received_at") < F.lit(HISTORY_END))
    old = PD.document_fields(spark, tables_dir).select("path", T.first_digit_run("report_id").alias("number")) \
            .join(received, "path", "left_semi").where("number is not null").select("number").distinct()
    old = materialize(old, os.path.join(out, "history_reports"))
    parts = []
    for rules, forms in ((V.QUOTE_RULES, PF.quote_forms(spark, tables_dir)),
                         (V.SERVICE_RULES, PF.service_forms(spark, tables_dir))):
        rows = checked_rows(forms, rules, strict).withColumn("number", T.first_digit_run(T.file_name("source_file")))
        rows = materialize(rows, os.path.join(out, f"{rules.form_type}_rows"))
        save_forest(rows.join(old, "number", "left_semi"), rules, out)
        new = with_scores(rows.join(old, "number", "left_anti"), rules, out, out)
        parts.append(scored_findings(new).select(F.lit(rules.form_type).alias("form_type"), "*"))
    return materialize(parts[0].unionByName(parts[1]), os.path.join(out, "findings"))
