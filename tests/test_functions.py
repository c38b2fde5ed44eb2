import random

from fieldaudit.functions import text as T


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_handles_unicode_space(spark):
    assert _one(spark, T.strip("v"), " \t abc \f　") == "abc"
    assert _one(spark, T.is_blank("v"), "  \r\n") is True
    assert _one(spark, T.is_blank("v"), "0") is False


def test_numeric_literals(spark):
    good = ["0", " 3 ", "1_000", "-0", "1e3", ".5", "5.", "inf", "-Infinity", "+2.5E-3"]
    bad = ["-1", "two", "5d", "1,5", "  ", "1__0", "_1", "nan", "1e", "0x10"]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string") \
        .select("v", T.is_numeric("v").alias("ok"), T.to_number("v").alias("x")).collect()
    got = {r["v"]: (r["ok"], r["x"]) for r in rows}
    for v in good:
        assert got[v][0] and got[v][1] == float(v.replace("_", "")), v
    assert got["-1"] == (True, -1.0)
    for v in bad[1:]:
        assert got[v][0] is False, v


def test_slug_and_digit_runs(spark):
    assert _one(spark, T.slug("v"), "Working hours missing/zero") == "WORKING_HOURS_MISSING_ZERO"
    assert _one(spark, T.slug("v"), " Run log!") == "_RUN_LOG_"
    assert _one(spark, T.first_digit_run("v"), "SR-12-9") == 12
    assert _one(spark, T.last_digit_run("v"), "s_3_44") == 44
    assert _one(spark, T.first_digit_run("v"), "abc") is None
    assert _one(spark, T.file_stem("v"), "a/b/quote_12_rev2.csv") == "quote_12_rev2"
