"""Form validation jobs: quote lines and service forms against their rule sets.

Every job here is one narrow projection after the exact-repeat removal, so
the only shuffle is that removal (plus the grouping of the per-material
reports). Findings carry the report number taken from the form's file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldaudit.functions import text as T
from fieldaudit.operators import forms as FO
from fieldaudit.operators import validation as V
from fieldaudit.runtime import load, materialize, run_dir

FINDING_COLUMNS = ["rule_order", "category", "issue", "action_request"]


def quote_forms(spark: SparkSession, tables_dir: str, tokens=T.NULL_TOKENS) -> DataFrame:
    return FO.prepare_forms(load(spark, tables_dir, "quote_lines"), V.QUOTE_RULES, tokens)


def service_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FO.prepare_forms(load(spark, tables_dir, "service_forms"), V.SERVICE_RULES)


def score_rows(forms: DataFrame, rules: V.RuleSet, strict: bool = False) -> DataFrame:
    """Findings of prepared form rows, one row per violated rule."""
    checks = V.rule_checks(rules, forms.columns, strict=strict)
    out = V.validate_rows(forms, checks, ["report_id", "source_file", "row_index"])
    return out.withColumn("sloppiness_score", F.lit(None).cast("double"))


# ---------------------------------------------------------------- loading

def load_quote_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote rows as the validators see them (wider missing-value token list)."""
    return quote_forms(spark, tables_dir, T.LOAD_NULL_TOKENS)


def apply_form_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service rows with ``working_hours`` folded into ``total_hours``."""
    rows = load(spark, tables_dir, "service_forms").dropDuplicates()
    return (FO.apply_aliases(rows, V.SERVICE_RULES.aliases)
              .select("source_file", "row_index", "total_hours", "aliased"))


# ---------------------------------------------------------------- full rule sets

def score_quote_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote-rule violation of every quote line; writes the findings table."""
    out = score_rows(quote_forms(spark, tables_dir), V.QUOTE_RULES)
    return materialize(out, run_dir(spark, "quote_findings"))


def score_service_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service-rule violation of every service form row; writes the findings table."""
    out = score_rows(service_forms(spark, tables_dir), V.SERVICE_RULES)
    return materialize(out, run_dir(spark, "service_findings"))


def combine_row_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote and service row findings in one table, report number in front."""
    cols = ["report_id", "form_type", "source_file", "row_index", *FINDING_COLUMNS]
    quote = score_rows(quote_forms(spark, tables_dir), V.QUOTE_RULES) \
        .withColumn("form_type", F.lit(V.QUOTE_RULES.form_type)).select(*cols)
    service = score_rows(service_forms(spark, tables_dir), V.SERVICE_RULES) \
        .withColumn("form_type", F.lit(V.SERVICE_RULES.form_type)).select(*cols)
    return quote.unionByName(service)


def invoice_blocked_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines that cannot be invoiced, with every issue and fix in rule order.

    The findings are gathered per line inside the projection (an array of
    violated checks), so no grouping shuffle is needed.
    """
    forms = quote_forms(spark, tables_dir)
    arr = V.findings_array(V.rule_checks(V.QUOTE_RULES, forms.columns))
    return (forms.select("report_id", "source_file", "row_index", arr.alias("f"))
                 .where(F.size("f") > 0)
                 .select("report_id", "source_file", "row_index",
                         F.size("f").cast("int").alias("n_findings"),
                         F.col("f.issue").alias("issues"),
                         F.col("f.action_request").alias("actions")))


# ---------------------------------------------------------------- single rules

def _single(forms: DataFrame, checks: list[V.Check], keep: list[str]) -> DataFrame:
    return V.validate_rows(forms, checks, keep).drop("rule_order")


def required_field_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or blank required fields of quote lines and service forms."""
    parts = []
    for rules, forms in ((V.QUOTE_RULES, quote_forms(spark, tables_dir)),
                         (V.SERVICE_RULES, service_forms(spark, tables_dir))):
        checks = V.required_checks(rules, set(forms.columns))
        arr = F.array_compact(F.array(*[
            F.when(c.violated, F.struct(F.lit(c.field).alias("field"),
                                        F.lit(c.rule_order).cast("int").alias("field_order"),
                                        F.lit(c.category).alias("category"),
                                        F.lit(c.issue).alias("issue"),
                                        F.lit(c.action_request).alias("action_request")))
            for c in checks]))
        parts.append(forms.select(F.lit(rules.form_type).alias("form_type"), "source_file",
                                  "row_index", F.inline(arr)))
    return parts[0].unionByName(parts[1])


def min_length_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines whose repair advice is too short after trimming."""
    forms = quote_forms(spark, tables_dir)
    checks = V.min_length_checks(V.QUOTE_RULES, set(forms.columns), 1)
    return _single(forms, checks, ["source_file", "row_index", "repair_advice"])


def numeric_min_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities and hour estimates that are not numbers or are negative."""
    forms = quote_forms(spark, tables_dir)
    checks = V.numeric_min_checks(V.QUOTE_RULES, set(forms.columns), 1)
    arr = F.array_compact(F.array(*[
        F.when(c.violated, F.struct(F.lit(c.field).alias("field"),
                                    F.col(c.field).alias("value"),
                                    F.lit(c.category).alias("category"),
                                    F.lit(c.issue).alias("issue"),
                                    F.lit(c.action_request).alias("action_request")))
        for c in checks]))
    return forms.select("source_file", "row_index", F.inline(arr))


def video_link_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service forms without a link into the shared video folder."""
    forms = service_forms(spark, tables_dir)
    checks = V.link_checks(V.SERVICE_RULES, set(forms.columns), 1)
    return _single(forms, checks, ["source_file", "row_index", "video_link"])


def materials_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines missing material code, specification or quantity (strict rule)."""
    forms = quote_forms(spark, tables_dir)
    needed = V.QUOTE_RULES.materials
    missing = F.array_compact(F.array(*[F.when(T.is_blank(f), F.lit(f)) for f in needed]))
    (check,) = V.materials_checks(V.QUOTE_RULES, set(forms.columns), 1, strict=True)
    return (forms.select("source_file", "row_index", missing.alias("missing_fields"))
                 .where(F.size("missing_fields") > 0)
                 .select("source_file", "row_index", "missing_fields",
                         F.lit(check.category).alias("category"),
                         F.lit(check.issue).alias("issue"),
                         F.lit(check.action_request).alias("action_request")))


def cross_field_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service forms where a true trigger lacks its required companion field."""
    forms = load(spark, tables_dir, "service_forms").dropDuplicates()
    checks = V.cross_field_checks(V.SERVICE_RULES, set(forms.columns), 1)
    return V.validate_rows(forms, checks, ["source_file", "row_index"]) \
        .withColumnRenamed("rule_order", "check_order")


def expected_true_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service forms whose attributes-complete answer is not an explicit yes."""
    forms = load(spark, tables_dir, "service_forms").dropDuplicates()
    checks = V.expected_true_checks(V.SERVICE_RULES, set(forms.columns), 1)
    return (_single(forms.withColumn("value", F.col("attributes_complete")), checks,
                    ["source_file", "row_index", "value"]))


# ---------------------------------------------------------------- features

def quote_defect_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten 0/1 defect features per quote line (anomaly model input)."""
    return FO.defect_features(quote_forms(spark, tables_dir), V.QUOTE_RULES)


def service_defect_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight defect features per service form row (anomaly model input)."""
    return FO.defect_features(service_forms(spark, tables_dir), V.SERVICE_RULES)


# ---------------------------------------------------------------- per material

def _material_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct quote lines with a material key and whether any rule fires.

    The key comes from the loader's view of the cell, the flag from the
    validators' view; both are computed from the same deduplicated row.
    """
    raw = load(spark, tables_dir, "quote_lines").dropDuplicates()
    validator_view = [T.null_tokens(f).alias(f) for f in V.QUOTE_RULES.fields]
    checks = V.rule_checks(V.QUOTE_RULES, V.QUOTE_RULES.fields)
    key = F.upper(T.strip(T.null_tokens("material_code", T.LOAD_NULL_TOKENS)))
    return (raw.select(FO.report_id_from_file("source_file", V.QUOTE_RULES.file_prefix).alias("report_id"),
                       key.alias("material_code_key"), *validator_view)
               .select("report_id", F.col("material_code_key").alias("material_key"),
                       (F.size(V.findings_array(checks)) > 0).alias("flagged"))
               .where(F.col("material_key").isNotNull() & (F.col("material_key") != "")))


def material_code_defect_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of quote lines per material code that break at least one rule."""
    lines = _material_lines(spark, tables_dir)
    return (lines.groupBy(F.col("material_key").alias("material_code"))
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.countDistinct("report_id").alias("n_reports"),
                      F.count_if("flagged").alias("n_flagged"))
                 .withColumn("flag_rate", F.col("n_flagged") / F.col("n_lines")))


def approx_distinct_reports_per_material(spark: SparkSession, tables_dir: str,
                                         rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct reports per material.

    The sketch merges map-side, so the very common code costs one fixed-size
    sketch per partition instead of a shuffle of all its report numbers.
    """
    lines = _material_lines(spark, tables_dir)
    return (lines.groupBy(F.col("material_key").alias("material_code"))
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.approx_count_distinct("report_id", rsd).alias("approx_reports")))


def normalized_codes(rows: DataFrame) -> DataFrame:
    """Every stored spelling of a material code, its canonical code and that code's share of faulty lines.

    The canonical code has no white space and is in upper case. Lines are
    counted per spelling first, so a common code is a few rows when its
    spellings meet.
    """
    validator_view = [T.null_tokens(f).alias(f) for f in V.QUOTE_RULES.fields]
    flagged = F.size(V.findings_array(V.rule_checks(V.QUOTE_RULES, V.QUOTE_RULES.fields))) > 0
    spelling = T.null_tokens("material_code", T.LOAD_NULL_TOKENS).alias("spelling")
    counts = (rows.dropDuplicates().select(spelling, *validator_view).select("spelling", flagged.alias("flagged"))
                  .where(~T.is_blank("spelling")).groupBy("spelling")
                  .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("flagged").alias("n_flagged")))
    same_code = Window.partitionBy("canonical_code")
    return (counts.withColumn("canonical_code", F.upper(F.translate("spelling", T.WHITESPACE, "")))
                  .withColumn("n_code_lines", F.sum("n_lines").over(same_code))
                  .select(F.col("spelling").alias("material_code"), "canonical_code", "n_lines", "n_code_lines",
                          (F.sum("n_flagged").over(same_code) / F.col("n_code_lines")).alias("code_flag_rate")))


def material_code_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical code of every spelling of a material code on the quote lines."""
    return normalized_codes(load(spark, tables_dir, "quote_lines"))
