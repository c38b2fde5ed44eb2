"""Report text → structured fields, cue flags, rule findings and drafted quote lines.

Everything is a ``Column`` expression over the document text (Java regex
through ``regexp_extract`` / ``rlike``), so extraction runs inside one
projection with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import text as T
from fieldaudit.functions.patterns import (
    CASE_SENSITIVE_FLAGS, DEFAULT_PATTERNS, EXCERPT_CHARS, SEARCH_FLAGS, WORD_FLAGS, ZERO_TIMES,
    ReportPatterns,
)

FLAG_KEYS = ("fuel_polisher_pump_leak", "fuel_level_indicator_issue",
             "repair_advice_present", "run_log_incomplete")


def capture(text: Column, pattern: str, flags: str = SEARCH_FLAGS) -> Column:
    """Group 1 of the first match, stripped; null when nothing matches."""
    p = flags + pattern
    return F.when(text.rlike(p), T.strip(F.regexp_extract(text, p, 1)))


def found(text: Column, pattern: str, flags: str = SEARCH_FLAGS) -> Column:
    """Whether the pattern occurs anywhere; false for null text."""
    return F.coalesce(text.rlike(flags + pattern), F.lit(False))


def report_id_columns(text: Column, path: Column, p: ReportPatterns = DEFAULT_PATTERNS) -> dict[str, Column]:
    """Report number from the caption, else the third '_' token of the file stem."""
    from_text = capture(text, p.report_id)
    from_name = F.try_element_at(F.split(T.file_stem(path), "_"), F.lit(3))
    return {
        "from_text": from_text,
        "from_name": from_name,
        "report_id": F.coalesce(from_text, from_name),
        "id_source": F.when(from_text.isNotNull(), F.lit("text"))
                      .when(from_name.isNotNull(), F.lit("file_name"))
                      .otherwise(F.lit("none")),
    }


def extract_fields(docs: DataFrame, p: ReportPatterns = DEFAULT_PATTERNS,
                   keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """All extracted fields of each document in one projection.

    Columns: report_id, id_source, arrival, departure, total_time_spent,
    attributes (null when absent), comments ('' when absent, whole),
    attributes_filled, the four cue flags, leak_remedied (a remedy word in
    the whole comments). Unused columns are pruned by the optimizer.
    """
    text = F.col("text")
    ids = report_id_columns(text, F.col("path"), p)
    stage1 = docs.select(
        *keep, "text",
        ids["report_id"].alias("report_id"),
        ids["id_source"].alias("id_source"),
        capture(text, p.arrival).alias("arrival"),
        capture(text, p.departure).alias("departure"),
        capture(text, p.total_time).alias("total_time_spent"),
        capture(text, p.attributes).alias("attributes"),
        F.coalesce(capture(text, p.comments), F.lit("")).alias("comments"),
        capture(text, p.run_log_line).alias("run_log_line"),
    )
    attrs = F.col("attributes")
    return stage1.select(
        *keep, "report_id", "id_source", "arrival", "departure", "total_time_spent",
        "attributes", "comments",
        F.coalesce((attrs != "") & attrs.rlike(CASE_SENSITIVE_FLAGS + p.attributes_filled),
                   F.lit(False)).alias("attributes_filled"),
        found(text, p.pump_leak).alias("fuel_polisher_pump_leak"),
        found(text, p.level_indicator).alias("fuel_level_indicator_issue"),
        found(text, p.repair_advice).alias("repair_advice_present"),
        F.coalesce(F.col("run_log_line").rlike(WORD_FLAGS + p.run_log_bad),
                   F.lit(False)).alias("run_log_incomplete"),
        found(F.col("comments"), p.remedy, WORD_FLAGS).alias("leak_remedied"),
    )


def hours_missing(total: Column) -> Column:
    return total.isNull() | total.isin(*ZERO_TIMES)


# The five text rules in output order: (rule_order, category, issue, action_request).
TEXT_RULES = (
    (1, "Admin", "Working hours missing/zero",
     "Enter arrival, departure, and total working time."),
    (2, "Attributes", "Attributes not filled",
     "Fill power/battery/capacity/spec fields."),
    (3, "Fuel System", "Action missing for fuel polisher pump leak",
     "Add remedy (repair/replace), parts, and hours estimate."),
    (4, "Fuel System", "Fuel level indicator decision missing",
     "Record customer decision (do not use / do not replace / replace)."),
    (5, "Electrical/Logging", "Run log not completed",
     "Attach metering run log or reschedule with tooling."),
)


def text_rule_predicates() -> list[Column]:
    """Violation predicates of the five text rules, over :func:`extract_fields` columns."""
    return [
        hours_missing(F.col("total_time_spent")),
        ~F.col("attributes_filled"),
        F.col("fuel_polisher_pump_leak") & ~F.col("leak_remedied"),
        F.col("fuel_level_indicator_issue"),
        F.col("run_log_incomplete"),
    ]


def text_findings(fields: DataFrame, keep: tuple[str, ...] = ("path", "report_id")) -> DataFrame:
    """One row per document and violated text rule."""
    arr = F.array_compact(F.array(*[
        F.when(pred, F.struct(F.lit(order).cast("int").alias("rule_order"),
                              F.lit(cat).alias("category"), F.lit(issue).alias("issue"),
                              F.lit(action).alias("action_request")))
        for pred, (order, cat, issue, action) in zip(text_rule_predicates(), TEXT_RULES)
    ]))
    return fields.select(*keep, F.inline(arr))


def structured_records(fields: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Nested record per document: times, attribute flag, four cue flags, excerpts."""
    flags = F.create_map(*[x for k in FLAG_KEYS for x in (F.lit(k), F.col(k))])
    excerpts = F.struct(
        F.substring("comments", 1, EXCERPT_CHARS).alias("comments"),
        F.substring(F.coalesce(F.col("attributes"), F.lit("")), 1, EXCERPT_CHARS).alias("attributes"),
    )
    return fields.select(*keep, "report_id", "arrival", "departure", "total_time_spent",
                         "attributes_filled", flags.alias("flags"), excerpts.alias("excerpts"))


# Quote lines a document implies: (advice text, any of these cues triggers it).
DRAFT_LINES = (
    ("Fuel polisher pump repair/replacement", ("fuel_polisher_pump_leak", "repair_advice_present")),
    ("Fuel level indicator replacement", ("fuel_level_indicator_issue",)),
)


def _any(cols: tuple[str, ...]) -> Column:
    out = F.col(cols[0])
    for c in cols[1:]:
        out = out | F.col(c)
    return out


def draft_quote_lines(fields: DataFrame, keep: tuple[str, ...] = ("path", "report_id")) -> DataFrame:
    """Drafted quote lines, numbered from 0 per document; the other four fields null."""
    advice = F.array_compact(F.array(*[F.when(_any(cues), F.lit(text)) for text, cues in DRAFT_LINES]))
    null = F.lit(None).cast("string")
    return (fields.select(*keep, F.posexplode(advice).alias("row_index", "repair_advice"))
                  .select(*keep, F.col("row_index").cast("long"), "repair_advice",
                          null.alias("material_code"), null.alias("specification"),
                          null.alias("quantity"), null.alias("hours_estimate")))
