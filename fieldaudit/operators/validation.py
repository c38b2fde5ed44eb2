"""Declarative row validation for quote and service forms.

A :class:`RuleSet` says which fields are required, which must be long enough,
numeric, link-like or true, and which fields become required when another is
true. :func:`rule_checks` turns it into an ordered list of boolean ``Column``
predicates; :func:`validate_rows` evaluates all of them in one projection and
emits one finding row per violation through ``inline``, so validation is a
map-only stage with no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import text as T

FINDING_FIELDS = ("rule_order", "category", "issue", "action_request")


@dataclass(frozen=True)
class LinkRule:
    field: str
    contains_any: tuple[str, ...]


@dataclass(frozen=True)
class CrossCheck:
    if_true: str
    then_required: tuple[str, ...]


@dataclass(frozen=True)
class RuleSet:
    """Validation rules for one form type."""

    form_type: str
    file_prefix: str
    fields: tuple[str, ...]
    required: tuple[str, ...] = ()
    min_length: dict[str, int] = field(default_factory=dict)
    numeric_min: dict[str, float] = field(default_factory=dict)
    links: tuple[LinkRule, ...] = ()
    expected_true: tuple[str, ...] = ()
    cross_checks: tuple[CrossCheck, ...] = ()
    aliases: dict[str, str] = field(default_factory=dict)
    # Quote lines must carry what invoicing needs.
    materials: tuple[str, ...] = ()


QUOTE_RULES = RuleSet(
    form_type="quote_stub",
    file_prefix="quote_",
    fields=("repair_advice", "material_code", "specification", "quantity", "hours_estimate"),
    required=("repair_advice", "material_code", "specification", "quantity", "hours_estimate"),
    min_length={"repair_advice": 5},
    numeric_min={"quantity": 0.0, "hours_estimate": 0.0},
    materials=("material_code", "specification", "quantity"),
)

SERVICE_RULES = RuleSet(
    form_type="service_report",
    file_prefix="service_",
    fields=(
        "arrival_time", "departure_time", "total_hours", "working_hours", "attributes_complete",
        "video_link", "materials_used", "materials_booked_order_id", "major_fault",
        "tech_support_consulted",
    ),
    required=("arrival_time", "departure_time", "total_hours", "attributes_complete"),
    links=(LinkRule("video_link", ("sharepoint",)),),
    expected_true=("attributes_complete",),
    cross_checks=(
        CrossCheck("materials_used", ("materials_booked_order_id",)),
        CrossCheck("major_fault", ("tech_support_consulted",)),
    ),
    aliases={"working_hours": "total_hours"},
)


@dataclass(frozen=True)
class Check:
    """One rule: a predicate that is true when the row violates it."""

    rule_order: int
    violated: Column
    category: str
    issue: str
    action_request: str
    field: str | None = None


def _absent(df_columns: set[str], f: str) -> bool:
    return f not in df_columns


def required_checks(rules: RuleSet, columns: set[str], start: int = 1) -> list[Check]:
    """A required field is missing when absent, null or blank; '0' and 'false' are present."""
    out = []
    for i, f in enumerate(rules.required):
        violated = F.lit(True) if _absent(columns, f) else T.is_blank(f)
        out.append(Check(start + i, violated, "Attributes", f"Required field '{f}' missing",
                         f"Fill in the '{f}' field completely.", f))
    return out


def min_length_checks(rules: RuleSet, columns: set[str], start: int) -> list[Check]:
    """Text shorter than the minimum after stripping, or not text at all."""
    out = []
    for i, (f, m) in enumerate(rules.min_length.items()):
        violated = F.lit(True) if _absent(columns, f) else F.coalesce(
            F.length(T.strip(f)) < F.lit(m), F.lit(True))
        out.append(Check(start + i, violated, "Attributes", f"Text for '{f}' too short",
                         f"Provide a more descriptive '{f}' (min {m} characters).", f))
    return out


def numeric_min_checks(rules: RuleSet, columns: set[str], start: int,
                       strict: bool = False) -> list[Check]:
    """A value that is not a number or below the minimum; blank cells pass unless strict."""
    out = []
    for i, (f, m) in enumerate(rules.numeric_min.items()):
        if _absent(columns, f):
            violated = F.lit(True)
        else:
            bad = F.coalesce(T.to_number(f) < F.lit(float(m)), F.lit(True))
            violated = bad if strict else (F.col(f).isNotNull() & bad)
        out.append(Check(start + i, violated, "Attributes",
                         f"Numeric value '{f}' below minimum ({m}) or missing",
                         f"Enter a valid number for '{f}' (>= {m}).", f))
    return out


def link_checks(rules: RuleSet, columns: set[str], start: int) -> list[Check]:
    """A link field that is not text or contains none of the expected substrings."""
    out = []
    for i, spec in enumerate(rules.links):
        f = spec.field
        violated = F.lit(True) if _absent(columns, f) else ~T.contains_any(f, spec.contains_any)
        out.append(Check(start + i, violated, "Evidence", f"Missing/invalid link in '{f}'",
                         f"Attach a valid URL containing one of: {', '.join(spec.contains_any)}.", f))
    return out


def materials_checks(rules: RuleSet, columns: set[str], start: int,
                     strict: bool = False) -> list[Check]:
    """Quote lines lacking what invoicing needs.

    By default only an absent column counts as missing (a blank cell does
    not); ``strict=True`` treats blank cells as missing too.
    """
    if not rules.materials:
        return []
    parts = []
    for f in rules.materials:
        if _absent(columns, f):
            parts.append(F.lit(True))
        elif strict:
            parts.append(T.is_blank(f))
    violated = F.lit(False)
    for p in parts:
        violated = violated | p
    return [Check(start, violated, "Materials", "Materials not fully specified for invoicing",
                  "Provide material code, specification and quantity; ensure the booking order is created.")]


def expected_true_checks(rules: RuleSet, columns: set[str], start: int) -> list[Check]:
    """A field that should be an explicit yes but is not."""
    out = []
    for i, f in enumerate(rules.expected_true):
        violated = F.lit(True) if _absent(columns, f) else ~T.is_true_word(f)
        out.append(Check(start + i, violated, "Attributes", f"Field '{f}' is not true",
                         f"Complete the attributes and confirm '{f}'.", f))
    return out


def cross_field_checks(rules: RuleSet, columns: set[str], start: int) -> list[Check]:
    """A true trigger field makes other fields required."""
    out = []
    order = start
    for cc in rules.cross_checks:
        trigger = F.lit(False) if _absent(columns, cc.if_true) else T.is_true_word(cc.if_true)
        for b in cc.then_required:
            blank = F.lit(True) if _absent(columns, b) else T.is_blank(b)
            out.append(Check(order, trigger & blank, "Cross-check",
                             f"Field '{b}' required when '{cc.if_true}' is true",
                             f"Fill in '{b}'.", b))
            order += 1
    return out


def rule_checks(rules: RuleSet, columns: set[str] | list[str], strict: bool = False,
                enforce_declared: bool = False) -> list[Check]:
    """All checks of a rule set in output order.

    Order: required fields, minimum lengths, numeric minimums, links, then
    the materials rule. ``enforce_declared`` appends the expected-true and
    cross-field checks, which are declared in the rule set but are not part
    of the default validation.
    """
    columns = set(columns)
    checks: list[Check] = []
    for make in (required_checks, min_length_checks):
        checks += make(rules, columns, len(checks) + 1)
    checks += numeric_min_checks(rules, columns, len(checks) + 1, strict)
    checks += link_checks(rules, columns, len(checks) + 1)
    checks += materials_checks(rules, columns, len(checks) + 1, strict)
    if enforce_declared:
        checks += expected_true_checks(rules, columns, len(checks) + 1)
        checks += cross_field_checks(rules, columns, len(checks) + 1)
    return checks


def _finding_struct(check: Check) -> Column:
    return F.struct(
        F.lit(check.rule_order).cast("int").alias("rule_order"),
        F.lit(check.category).alias("category"),
        F.lit(check.issue).alias("issue"),
        F.lit(check.action_request).alias("action_request"),
    )


def findings_array(checks: list[Check]) -> Column:
    """Array of finding structs, one per violated check, in check order."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(c.violated, F.lit(False)), _finding_struct(c)) for c in checks
    ]))


def validate_rows(df: DataFrame, checks: list[Check], keep: list[str]) -> DataFrame:
    """One row per violated check: ``keep`` columns plus the finding fields."""
    return (df.select(*keep, findings_array(checks).alias("_f"))
              .select(*keep, F.inline("_f")))
