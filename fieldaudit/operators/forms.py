"""Form rows as the validators see them, and their defect features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import text as T
from fieldaudit.operators.validation import RuleSet


def report_id_from_file(source_file: Column | str, prefix: str) -> Column:
    """File stem minus a leading prefix matched ignoring case."""
    stem = T.file_stem(source_file)
    return F.regexp_replace(stem, "^(?i)" + prefix.replace(".", r"\."), "")


def prepare_forms(rows: DataFrame, rules: RuleSet,
                  tokens: tuple[str, ...] = T.NULL_TOKENS) -> DataFrame:
    """Exact repeats removed, report number from the file name, null tokens nulled.

    The exact-repeat removal is the one shuffle of form validation; its
    partial aggregation runs map-side, and everything after it is narrow.
    """
    present = [f for f in rules.fields if f in rows.columns]
    return (rows.dropDuplicates()
                .select(report_id_from_file("source_file", rules.file_prefix).alias("report_id"),
                        "source_file", "row_index",
                        *[T.null_tokens(f, tokens).alias(f) for f in present]))


def apply_aliases(forms: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Fill canonical columns from synonym columns and drop the synonyms.

    Adds ``aliased``: true when any canonical value came from a synonym.
    """
    aliased = F.lit(False)
    out = forms
    for alias, canonical in aliases.items():
        if alias not in out.columns:
            continue
        if canonical in out.columns:
            took = F.col(canonical).isNull() & F.col(alias).isNotNull()
            filled = F.coalesce(F.col(canonical), F.col(alias))
        else:
            took = F.col(alias).isNotNull()
            filled = F.col(alias)
        # both are evaluated on the stored values, before the synonym is dropped
        out = out.withColumns({"_took_" + alias: took, canonical: filled})
        aliased = aliased | F.col("_took_" + alias)
    out = out.withColumn("aliased", aliased)
    drop = [c for c in out.columns if c.startswith("_took_")] + \
        [a for a in aliases if a in forms.columns]
    return out.drop(*drop)


def defect_feature_columns(rules: RuleSet, columns: list[str] | set[str], strict: bool = False) -> list[Column]:
    """Defect features of one form row, 1.0 meaning defective.

    missing__F per required field, short__F per minimum length, ltmin__F per
    numeric minimum (a blank is a defect here), url_contains__F per link
    rule (1.0 when no expected substring is found), false__F per
    expected-true field (1.0 for 'false' or '0'; when ``strict``, for all but
    an explicit yes), then the share of missing required fields and the sum of
    all features including that share.
    """
    columns = set(columns)

    def flag(c: Column) -> Column:
        return F.when(c, F.lit(1.0)).otherwise(F.lit(0.0))

    feats: list[tuple[str, Column]] = []
    for f in rules.required:
        feats.append((f"missing__{f}", F.lit(1.0) if f not in columns else flag(T.is_blank(f))))
    for f, m in rules.min_length.items():
        c = F.lit(1.0) if f not in columns else flag(
            F.coalesce(F.length(T.strip(f)), F.lit(0)) < F.lit(m))
        feats.append((f"short__{f}", c))
    for f, m in rules.numeric_min.items():
        c = F.lit(1.0) if f not in columns else flag(
            F.coalesce(T.to_number(f) < F.lit(float(m)), F.lit(True)))
        feats.append((f"ltmin__{f}", c))
    for spec in rules.links:
        f = spec.field
        c = F.lit(1.0) if f not in columns else flag(~T.contains_any(f, spec.contains_any))
        feats.append((f"url_contains__{f}", c))
    for f in rules.expected_true:
        said_no = F.coalesce(F.lower(F.col(f)).isin("false", "0"), F.lit(False))
        c = F.lit(1.0) if f not in columns else flag(~T.is_true_word(f) if strict else said_no)
        feats.append((f"false__{f}", c))
    missing = [c for name, c in feats if name.startswith("missing__")]
    share = F.lit(0.0)
    if missing:
        total = missing[0]
        for c in missing[1:]:
            total = total + c
        share = total / F.lit(float(len(missing)))
    count = F.lit(0.0)
    for _, c in feats:
        count = count + c
    count = count + share
    feats.append(("agg_missing_required", share))
    feats.append(("agg_flags_count", count))
    return [c.alias(name) for name, c in feats]


def feature_names(rules: RuleSet) -> list[str]:
    return [f"missing__{f}" for f in rules.required] + \
        [f"short__{f}" for f in rules.min_length] + \
        [f"ltmin__{f}" for f in rules.numeric_min] + \
        [f"url_contains__{s.field}" for s in rules.links] + \
        [f"false__{f}" for f in rules.expected_true] + \
        ["agg_missing_required", "agg_flags_count"]


def defect_features(forms: DataFrame, rules: RuleSet, keep: tuple[str, ...] = ("source_file", "row_index")) -> DataFrame:
    return forms.select(*keep, *defect_feature_columns(rules, forms.columns))
