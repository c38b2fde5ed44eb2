"""Reference SQL (DuckDB dialect) stating what some queries return, for cross-checking.

Each statement reads the input tables as views named after them.
"""

from __future__ import annotations

# One description per code: the row with the lowest position.
TAXONOMY_CODES = """
SELECT code, position, issue, action FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY position, issue) AS rn FROM taxonomy)
WHERE rn = 1
"""

# Each scored report's latest run; per code the larger valid probability wins.
LATEST_LABEL_SCORES = """
WITH s AS (
  SELECT DISTINCT CAST(NULLIF(regexp_extract(report_id, '[0-9]+'), '') AS BIGINT) AS report_id,
         label_code, probability, scored_at, model_version
  FROM label_scores WHERE regexp_matches(report_id, '[0-9]')),
run AS (SELECT * FROM s WHERE scored_at = (SELECT max(scored_at) FROM s s2 WHERE s2.report_id = s.report_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_id, label_code ORDER BY
      (probability IS NOT NULL AND NOT isnan(probability)) DESC,
      CASE WHEN probability IS NOT NULL AND NOT isnan(probability) THEN probability END DESC,
      model_version DESC) AS rn
  FROM run)
SELECT report_id, label_code, probability, scored_at, model_version FROM ranked WHERE rn = 1
"""

# Model findings at or above 0.5, described from the taxonomy.
THRESHOLD_LABEL_SCORES = f"""
WITH latest AS ({LATEST_LABEL_SCORES}), tax AS ({TAXONOMY_CODES})
SELECT l.report_id, l.label_code, round(l.probability, 3) AS confidence,
       t.issue, t.action AS action_request, 'ml' AS source
FROM latest l LEFT JOIN tax t ON t.code = l.label_code
WHERE l.probability IS NOT NULL AND NOT isnan(l.probability) AND l.probability >= 0.5
"""

# Reports flagged per label at thresholds 0.40 to 0.70.
THRESHOLD_SWEEP = f"""
WITH latest AS ({LATEST_LABEL_SCORES}),
v AS (SELECT * FROM latest WHERE probability IS NOT NULL AND NOT isnan(probability)),
t AS (SELECT unnest([0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70]::DOUBLE[]) AS threshold)
SELECT label_code, threshold, CAST(count(*) FILTER (WHERE probability >= threshold) AS BIGINT) AS n_reports,
       CAST(count(*) AS BIGINT) AS n_scored,
       count(*) FILTER (WHERE probability >= threshold) / count(*) AS share
FROM v, t GROUP BY label_code, threshold
"""

# White space as Python's str.isspace sees it, as an RE2 character class.
_WS = "[\\s\\x{a0}\\x{1c}-\\x{1f}\\x{85}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1680}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


# Documents per UTC day, repeats once, with undecodable ones.
DAILY_INTAKE_SUMMARY = """
WITH d AS (SELECT DISTINCT * FROM report_texts)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT path) AS BIGINT) AS n_paths,
       CAST(count(*) FILTER (WHERE text IS NULL OR """ + _strip("text") + """ = '') AS BIGINT) AS n_undecodable
FROM d GROUP BY 1
"""

# Quote-rule violations of every distinct quote line (blank numbers pass).
_QUOTE_CELLS = """
  SELECT source_file, row_index,
    {cells}
  FROM (SELECT DISTINCT * FROM quote_lines)
"""
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
_FIELDS = ("repair_advice", "material_code", "specification", "quantity", "hours_estimate")
_NUM = ("^[+-]?(([0-9](_?[0-9])*)(\\.([0-9](_?[0-9])*)?)?|\\.[0-9](_?[0-9])*)"
        "([eE][+-]?[0-9](_?[0-9])*)?$")
SCORE_QUOTE_FORMS = """
WITH q AS (""" + _QUOTE_CELLS.format(cells=",\n    ".join(
    f"CASE WHEN {f} IN {_TOKENS} THEN NULL ELSE {f} END AS {f}" for f in _FIELDS)) + """),
checks AS (
""" + "\nUNION ALL\n".join(
    [f"  SELECT source_file, row_index, {i + 1} AS rule_order FROM q WHERE {f} IS NULL OR {_strip(f)} = ''"
     for i, f in enumerate(_FIELDS)]
    + ["  SELECT source_file, row_index, 6 FROM q WHERE repair_advice IS NULL OR length(" + _strip("repair_advice") + ") < 5"]
    + [f"  SELECT source_file, row_index, {7 + i} FROM q WHERE {f} IS NOT NULL AND NOT ("
       f"regexp_matches({_strip(f)}, '{_NUM}') AND TRY_CAST(replace({_strip(f)}, '_', '') AS DOUBLE) >= 0"
       f" OR regexp_matches(lower({_strip(f)}), '^[+]?(inf|infinity)$'))"
       for i, f in enumerate(("quantity", "hours_estimate"))]) + """)
SELECT source_file, row_index, CAST(rule_order AS INTEGER) AS rule_order FROM checks
"""

ORACLES: dict[str, str] = {
    "taxonomy_codes": TAXONOMY_CODES,
    "latest_label_scores": LATEST_LABEL_SCORES,
    "threshold_label_scores": THRESHOLD_LABEL_SCORES,
    "threshold_sweep": THRESHOLD_SWEEP,
    "daily_intake_summary": DAILY_INTAKE_SUMMARY,
    "score_quote_forms": SCORE_QUOTE_FORMS,
}
