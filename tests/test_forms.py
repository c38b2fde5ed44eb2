"""Rule and feature semantics of form validation on rows built here."""

from fieldaudit.operators import forms as FO
from fieldaudit.operators import validation as V
from fieldaudit.plans import forms as PF

QUOTE_SCHEMA = ("source_file string, row_index bigint, repair_advice string, material_code string, "
                "specification string, quantity string, hours_estimate string")


def _quote(spark, rows):
    return FO.prepare_forms(spark.createDataFrame(rows, QUOTE_SCHEMA), V.QUOTE_RULES)


def test_quote_rules_edge_cases(spark):
    rows = [
        ("q/quote_1.csv", 0, "Replace pump seal", "MC-1", "spec", "0", "1.5"),      # clean
        ("q/quote_1.csv", 1, " abcd ", "MC-1", "spec", "-1", "two"),               # short, 2 numeric
        ("q/quote_1.csv", 2, None, "", "\t", None, "NaN"),                         # blanks pass numeric
        ("q/QUOTE_2.csv", 0, "abcde", "MC-2", "spec", "1_000", " 3 "),             # clean
        ("q/quote_2.csv", 0, "abcde", "MC-2", "spec", "5d", "1,5"),                # numeric both
        ("q/quote_2.csv", 0, "abcde", "MC-2", "spec", "5d", "1,5"),                # exact repeat
    ]
    out = PF.score_rows(_quote(spark, rows), V.QUOTE_RULES).collect()
    got = sorted((r["source_file"], r["row_index"], r["rule_order"]) for r in out)
    assert got == [
        ("q/quote_1.csv", 1, 6), ("q/quote_1.csv", 1, 7), ("q/quote_1.csv", 1, 8),
        ("q/quote_1.csv", 2, 1), ("q/quote_1.csv", 2, 2), ("q/quote_1.csv", 2, 3),
        ("q/quote_1.csv", 2, 4), ("q/quote_1.csv", 2, 5), ("q/quote_1.csv", 2, 6),
        ("q/quote_2.csv", 0, 7), ("q/quote_2.csv", 0, 8),
    ]
    ids = {r["source_file"]: r["report_id"] for r in out}
    assert ids["q/quote_1.csv"] == "1"
    msg = [r for r in out if r["rule_order"] == 7][0]
    assert msg["issue"] == "Numeric value 'quantity' below minimum (0.0) or missing"
    assert msg["action_request"] == "Enter a valid number for 'quantity' (>= 0.0)."


def test_materials_rule_fires_only_for_absent_columns(spark):
    forms = _quote(spark, [("q/quote_3.csv", 0, "abcde", None, " ", "", "1")])
    assert {c.rule_order for c in V.rule_checks(V.QUOTE_RULES, forms.columns)} == set(range(1, 10))
    assert 9 not in {r["rule_order"] for r in PF.score_rows(forms, V.QUOTE_RULES).collect()}
    no_code = forms.drop("material_code")
    assert 9 in {r["rule_order"] for r in PF.score_rows(no_code, V.QUOTE_RULES).collect()}
    strict = PF.score_rows(forms, V.QUOTE_RULES, strict=True).collect()
    assert 9 in {r["rule_order"] for r in strict}


def test_quote_features_example(spark):
    forms = _quote(spark, [("q/quote_4.csv", 0, "Fuel polisher pump repair", None, None, None, None)])
    r = FO.defect_features(forms, V.QUOTE_RULES).first()
    assert [r[f"missing__{f}"] for f in V.QUOTE_RULES.required] == [0.0, 1.0, 1.0, 1.0, 1.0]
    assert r["ltmin__quantity"] == 1.0 and r["ltmin__hours_estimate"] == 1.0
    assert r["agg_missing_required"] == 0.8
    assert abs(r["agg_flags_count"] - 6.8) < 1e-12


def test_service_features_and_link(spark):
    schema = ("source_file string, row_index bigint, arrival_time string, departure_time string, "
              "total_hours string, working_hours string, attributes_complete string, video_link string, "
              "materials_used string, materials_booked_order_id string, major_fault string, "
              "tech_support_consulted string")
    rows = [("f/service_1.csv", 0, "08:00", "09:00", None, "2.5", "false", "see SharePoint", "yes", "", "1", "x"),
            ("f/service_2.csv", 0, "08:00", "09:00", "1", None, "no", "https://example.com/v", "0", None, "no", None)]
    raw = spark.createDataFrame(rows, schema)
    forms = FO.prepare_forms(raw, V.SERVICE_RULES)
    feats = {r["source_file"]: r for r in FO.defect_features(forms, V.SERVICE_RULES).collect()}
    assert feats["f/service_1.csv"]["false__attributes_complete"] == 1.0
    assert feats["f/service_2.csv"]["false__attributes_complete"] == 0.0
    assert feats["f/service_1.csv"]["url_contains__video_link"] == 0.0
    assert feats["f/service_2.csv"]["url_contains__video_link"] == 1.0
    found = {(r["source_file"], r["rule_order"]) for r in PF.score_rows(forms, V.SERVICE_RULES).collect()}
    assert found == {("f/service_1.csv", 3), ("f/service_2.csv", 5)}
    aliased = {r["source_file"]: r for r in FO.apply_aliases(raw, V.SERVICE_RULES.aliases).collect()}
    assert aliased["f/service_1.csv"]["total_hours"] == "2.5" and aliased["f/service_1.csv"]["aliased"]
    cross = V.validate_rows(raw, V.cross_field_checks(V.SERVICE_RULES, set(raw.columns), 1),
                            ["source_file"]).collect()
    assert [(r["source_file"], r["rule_order"]) for r in cross] == [("f/service_1.csv", 1)]
