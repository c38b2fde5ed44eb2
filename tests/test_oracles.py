"""Spark jobs against their reference SQL run by DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from fieldaudit import sql
from fieldaudit.plans import documents, findings, forms, dataset

JOBS = {
    "taxonomy_codes": dataset.taxonomy_codes,
    "latest_label_scores": findings.latest_label_scores,
    "threshold_label_scores": findings.threshold_label_scores,
    "threshold_sweep": findings.threshold_sweep,
    "daily_intake_summary": documents.daily_intake_summary,
    "score_quote_forms": forms.score_quote_forms,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, odd_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("taxonomy", "label_scores", "report_texts", "quote_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(odd_dir, t)}.parquet'")
    ref = con.execute(sql.ORACLES[name]).fetchdf()
    got = JOBS[name](spark, odd_dir).select(*ref.columns).toPandas()
    if "day" in ref.columns:
        for df in (ref, got):
            df["day"] = [str(v)[:10] for v in df["day"]]
    key = lambda rows: sorted(tuple(map(str, map(_norm, r))) for r in rows)
    assert key(got.itertuples(index=False)) == key(ref.itertuples(index=False))
