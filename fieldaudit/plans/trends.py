"""What changes over time: findings resolved by later versions, drift of new records, patterns of past complaints."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.functions import text as T
from fieldaudit.operators import documents as D
from fieldaudit.operators import extraction as X
from fieldaudit.operators import merge as M
from fieldaudit.operators import records as R
from fieldaudit.operators import taxonomy as TX
from fieldaudit.plans import dataset as PDS
from fieldaudit.plans import documents as PD
from fieldaudit.runtime import load, materialize, run_dir

MIN_TOGETHER = 3
MIN_CONFIDENCE = 0.5
NOT_FILLED = "attributes_not_filled"


def resolution_status(versions: DataFrame, findings: DataFrame) -> DataFrame:
    """Per report and violated rule, whether a later version of the document resolved it.

    ``versions`` has ``report_id, path, received_at``; ``findings`` also
    ``rule_order`` and ``issue``. One report number can be on a large share of all
    documents, so its versions are aggregated, or spread where they are joined.
    """
    place = F.struct("received_at", "path")
    versions = M.spread(versions.where("report_id is not null")).select("report_id", "share", place.alias("version"))
    reports = versions.groupBy("report_id").agg(F.count(F.lit(1)).alias("n_versions"))
    violated = (findings.where("report_id is not null").groupBy("report_id", "rule_order", "issue")
                        .agg(F.count(F.lit(1)).alias("n_violating"), F.min(place).alias("first"), F.max(place).alias("last")))
    later = versions.join(M.on_every_share(violated.select("report_id", "rule_order", "last")), ["report_id", "share"]).where("version > last") \
                    .groupBy("report_id", "rule_order").agg(F.min("version").alias("next"))
    return (violated.join(reports, "report_id").join(later, ["report_id", "rule_order"], "left")
                    .select("report_id", "rule_order", "issue", "n_versions", "n_violating",
                            F.col("first.received_at").alias("first_reported"), F.col("next.received_at").alias("resolved_at"),
                            F.when(F.col("next").isNull(), "open").otherwise("resolved").alias("status")))


def finding_resolution_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which text-rule findings of each report are still open, and when the others were resolved."""
    keep = ("path", "received_at")
    fields = materialize(PD.document_fields(spark, tables_dir, keep), run_dir(spark, "document_versions"))
    return resolution_status(fields.select("report_id", *keep), X.text_findings(fields, ("report_id", *keep)))


def true_measures(filled: dict[str, Column]) -> Column:
    """Names of the measures that hold for a structured record."""
    flags = F.map_keys(F.map_filter("flags", lambda k, v: F.coalesce(v, F.lit(False))))
    named = F.transform(F.coalesce(flags, F.array().cast("array<string>")), lambda k: F.concat(F.lit("flag__"), k))
    rest = [F.when(F.col("attributes_filled"), F.lit("attributes_filled"))]
    rest += [F.when(~T.is_blank(c), F.lit(f"filled__{k}")) for k, c in filled.items()]
    return F.concat(F.array_compact(F.array(*rest)), named)


def record_drift(new: DataFrame, old: DataFrame) -> DataFrame:
    """Share of new records per month for which each measure holds, against all old records."""
    filled = {k: F.col(k) for k in ("arrival", "departure", "total_time_spent")} | {
        k: F.col(f"excerpts.{k}") for k in ("comments", "attributes")}
    measures = ["attributes_filled", *(f"filled__{k}" for k in filled),
                *(f"flag__{k}" for k in sorted({*X.FLAG_KEYS, *R.flag_keys(old)}))]
    new = new.select(F.trunc(D.utc_day("received_at"), "month").alias("month"), true_measures(filled).alias("holds")) \
             .where("month is not null")
    months = new.groupBy("month").agg(F.count(F.lit(1)).alias("n_new")) \
                .withColumn("measure", F.explode(F.array(*map(F.lit, measures))))
    new_true = new.select("month", F.explode("holds").alias("measure")).groupBy("month", "measure").agg(F.count(F.lit(1)).alias("n_true"))
    old_true = old.select(F.explode(true_measures(filled)).alias("measure")).groupBy("measure").agg(F.count(F.lit(1)).alias("n_old_true"))
    n_old = old.count()
    share = F.coalesce("n_old_true", F.lit(0)) / F.lit(n_old) if n_old else F.lit(None).cast("double")
    return (months.join(new_true, ["month", "measure"], "left").join(old_true, "measure", "left")
                  .select("month", "measure", "n_new", (F.coalesce("n_true", F.lit(0)) / F.col("n_new")).alias("new_rate"),
                          share.alias("historical_rate"))
                  .withColumn("drift", F.col("new_rate") - F.col("historical_rate")))


def structured_record_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly drift of new reports' extracted records, which tells when to train the model again."""
    keep = ("path", "received_at")
    new = materialize(X.structured_records(PD.document_fields(spark, tables_dir, keep), keep), run_dir(spark, "dated_records"))
    return record_drift(new, R.accepted_records(PDS.structured_reports(spark, tables_dir)))


def complaint_patterns(labelled: DataFrame, codes: list[str]) -> DataFrame:
    """Cues that go with a complaint code often enough: ``cue, label_code, n_both, confidence``.

    ``labelled`` has the ``cues`` and the ``label_list`` of each record.
    """
    known = F.array_intersect("label_list", F.array(*map(F.lit, codes)))
    cues = labelled.select(F.explode("cues").alias("cue"), known.alias("known"))
    n_cue = cues.groupBy("cue").agg(F.count(F.lit(1)).alias("n_cue"))
    both = cues.select("cue", F.explode("known").alias("label_code")).groupBy("cue", "label_code").agg(F.count(F.lit(1)).alias("n_both"))
    return (both.join(n_cue, "cue").select("cue", "label_code", "n_both", (F.col("n_both") / F.col("n_cue")).alias("confidence"))
                .where((F.col("n_both") >= MIN_TOGETHER) & (F.col("confidence") >= MIN_CONFIDENCE)))


def suggest_issues_from_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely further issues of each new report, from cues that went with complaint codes before."""
    taxonomy = load(spark, tables_dir, "taxonomy")
    table = PDS.training_inputs(spark, tables_dir).where("label_list is not null")
    flags = [F.when(F.col(f"`{c}`"), F.lit(c.removeprefix("flag__"))) for c in table.columns if c.startswith("flag__")]
    not_filled = F.when(~F.coalesce("attributes_filled", F.lit(False)), F.lit(NOT_FILLED))
    labelled = table.select(F.array_compact(F.array(*flags, not_filled)).alias("cues"), "label_list")
    patterns = materialize(complaint_patterns(labelled, TX.code_list(taxonomy)),
                           os.path.join(run_dir(spark, "complaint_patterns"), "patterns"))
    cues = F.array_compact(F.array(*[F.when(F.col(k), F.lit(k)) for k in X.FLAG_KEYS], not_filled))
    new = PD.document_fields(spark, tables_dir).select("path", "report_id", F.explode(cues).alias("cue"))
    best = (new.join(patterns, "cue").groupBy("path", "report_id", "label_code")
               .agg(F.min(F.struct((-F.col("confidence")).alias("less"), "cue")).alias("best")))
    described = TX.codes(taxonomy).select(F.col("code").alias("label_code"), "issue", F.col("action").alias("action_request"))
    return best.join(F.broadcast(described), "label_code").select(
        "path", "report_id", "label_code", "best.cue", (-F.col("best.less")).alias("confidence"), "issue", "action_request")
