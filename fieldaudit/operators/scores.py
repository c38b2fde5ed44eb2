"""Stored model scores: keep each report's latest run and turn it into findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.functions import text as T
from fieldaudit.functions.numeric import exact_round, valid_probability

# Thresholds offered when choosing the decision threshold.
SWEEP_THRESHOLDS = (0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per report (first digit run of its id), the rows of its latest scoring run.

    If a code appears twice in that run, the larger valid probability wins
    (null and NaN lose). Each code's latest score comes from an aggregate that
    combines before the shuffle; codes that the report's latest run no longer
    has are dropped among those few rows, so scores are never joined.
    """
    p = F.col("probability")
    order = F.struct("scored_at", valid_probability(p).alias("v"),
                     F.when(valid_probability(p), p).alias("p"), F.col("model_version"))
    best = F.max_by(F.struct("probability", "scored_at", "model_version"), order).alias("best")
    rows = scores.withColumn("report_id", T.first_digit_run("report_id")) \
        .where(F.col("report_id").isNotNull() & F.col("scored_at").isNotNull())
    codes = rows.groupBy("report_id", "label_code").agg(best).select("report_id", "label_code", "best.*")
    latest = F.max("scored_at").over(Window.partitionBy("report_id"))
    return codes.withColumn("latest", latest).where(F.col("scored_at") == F.col("latest")) \
        .select("report_id", "label_code", "probability", "scored_at", "model_version")


def thresholded(latest: DataFrame, taxonomy_codes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Model findings: valid probabilities at or above the threshold, described from the taxonomy."""
    p = F.col("probability")
    kept = latest.where(valid_probability(p) & (p >= F.lit(threshold)))
    desc = taxonomy_codes.select(F.col("code").alias("label_code"), "issue",
                                 F.col("action").alias("action_request"))
    return (kept.join(F.broadcast(desc), "label_code", "left")
                .select("report_id", "label_code", exact_round(p, 3).alias("confidence"),
                        "issue", "action_request", F.lit("ml").alias("source")))


def sweep(latest: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Reports flagged per label at each threshold, in one aggregation pass."""
    p = F.col("probability")
    valid = latest.where(valid_probability(p))
    counts = valid.groupBy("label_code").agg(
        F.count(F.lit(1)).alias("n_scored"),
        *[F.count_if(p >= F.lit(t)).alias(f"n{i}") for i, t in enumerate(thresholds)])
    pairs = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"n{i}").alias("n_reports"))
                      for i, t in enumerate(thresholds)])
    return (counts.select("label_code", "n_scored", F.inline(pairs))
                  .select("label_code", "threshold", "n_reports", "n_scored",
                          (F.col("n_reports") / F.col("n_scored")).alias("share")))


def quantiles(latest: DataFrame, levels=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate per-label quantiles (mergeable sketches) with exact counts."""
    p = F.col("probability")
    valid = latest.where(valid_probability(p))
    agg = valid.groupBy("label_code").agg(
        F.percentile_approx(p, list(levels), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), F.col("q")[i].alias("value"))
                      for i, lv in enumerate(levels)])
    return agg.select("label_code", F.inline(pairs), "n")
