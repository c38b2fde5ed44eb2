"""Streaming and incremental jobs.

Inputs arrive as files in a landing folder (here written by Spark from the
given tables, one file group per UTC day of arrival). Each job is a
Structured Streaming query with a checkpoint; ``foreachBatch`` writes every
micro-batch into its own ``batch=<id>`` partition of an append-only log,
overwriting only that partition, so a replayed batch after a restart
replaces its own output instead of duplicating it. Upserts are expressed
as a log of versions: the current table is "the latest version per key",
computed with a grouped aggregate, which needs no rewrite of old data and
no table format with MERGE support.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.functions import text as T
from fieldaudit.functions.patterns import EXCERPT_CHARS
from fieldaudit.operators import documents as D
from fieldaudit.operators import extraction as X
from fieldaudit.operators import merge as M
from fieldaudit.operators import scores as S
from fieldaudit.operators import taxonomy as TX
from fieldaudit.operators import validation as V
from fieldaudit.operators import forms as FO
from fieldaudit.plans import documents as PD
from fieldaudit.runtime import load, run_dir

FILES_PER_TRIGGER = 64


def land_by_day(df: DataFrame, ts_col: str, path: str) -> str:
    """Write ``df`` as arrival files, one folder per UTC day of ``ts_col``.

    A day's rows are brought together first (large days are split), so the
    number of files, and with it of micro-batches, follows the days and not
    the tasks that wrote them.
    """
    df.withColumn("arrival_day", D.utc_day(ts_col)).hint("rebalance", "arrival_day").write.mode("error") \
        .partitionBy("arrival_day").parquet(path)
    return path


def land_by_file(df: DataFrame, path: str, buckets: int = 32) -> str:
    """Write form rows as arrival files grouped by a hash of their source file."""
    df.withColumn("arrival_group", F.abs(F.xxhash64("source_file")) % buckets).write.mode("error") \
        .partitionBy("arrival_group").parquet(path)
    return path


def _stream(spark: SparkSession, schema, path: str) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_TRIGGER)
                 .parquet(path))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing a replayed copy."""
    df.write.mode("overwrite").parquet(os.path.join(log, f"batch={batch_id}"))


def _read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    if not os.path.isdir(log) and "://" not in log:
        return spark.createDataFrame([], schema + ", batch long")
    return spark.read.parquet(log)


# ---------------------------------------------------------------- report audit

def copy_key():
    """Orders copies of one path: arrival time, an error report first, then a text digest."""
    return F.struct(F.col("received_at"), F.col("decode_error").isNotNull().alias("has_error"),
                    F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_hash"))


def _audit_batch(out: str):
    """Audit a batch's documents and write each kind of result; their texts are read once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        current = D.latest_copies(batch).withColumns({"copy_key": copy_key(), "blank": T.is_blank("text")})
        excerpts = {c: F.substring(c, 1, EXCERPT_CHARS) for c in ("comments", "attributes")}
        copies = X.extract_fields(current, keep=("path", "copy_key", "blank", "decode_error", "received_at")) \
            .withColumns(excerpts).persist()
        fields = copies.where(~F.col("blank"))
        _write_batch(copies.select("path", "copy_key"), os.path.join(out, "copies"), batch_id)
        _write_batch(X.text_findings(fields, keep=("path", "report_id", "copy_key")),
                     os.path.join(out, "findings"), batch_id)
        _write_batch(X.structured_records(fields, keep=("path", "copy_key")),
                     os.path.join(out, "records"), batch_id)
        _write_batch(X.draft_quote_lines(fields, keep=("path", "report_id", "copy_key")),
                     os.path.join(out, "quote_lines"), batch_id)
        _write_batch(copies.where("blank").select(
            "path", "decode_error", "received_at", "copy_key"), os.path.join(out, "quarantine"), batch_id)
        copies.unpersist()
    return handle


def current_copies(spark: SparkSession, out: str) -> DataFrame:
    """The winning copy key per path over all processed batches, and the first batch that had it."""
    copies = spark.read.parquet(os.path.join(out, "copies"))
    winner = F.max(F.struct("copy_key", (-F.col("batch")).alias("newness"))).alias("winner")
    return copies.groupBy("path").agg(winner).select("path", "winner.copy_key", (-F.col("winner.newness")).alias("batch"))


def current_view(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Rows of ``table`` that belong to each path's winning copy (one batch's copy only)."""
    rows = spark.read.parquet(os.path.join(out, table))
    return rows.join(current_copies(spark, out), ["path", "batch"], "left_semi")


def stream_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit documents as they land; the findings view equals a batch audit of all of them."""
    root = run_dir(spark, "stream_report_audit")
    docs = load(spark, tables_dir, "report_texts")
    landing = land_by_day(docs, "received_at", os.path.join(root, "landing"))
    schema = docs.schema
    out = os.path.join(root, "state")
    _run(_stream(spark, schema, landing).drop("arrival_day"), _audit_batch(out),
         os.path.join(root, "checkpoint"))
    return current_view(spark, out, "findings").select(
        "path", "report_id", "rule_order", "category", "issue", "action_request")


# ---------------------------------------------------------------- quote validation

def stream_quote_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate quote rows as files arrive; repeated rows across batches are dropped."""
    root = run_dir(spark, "stream_quote_validation")
    rows = load(spark, tables_dir, "quote_lines")
    landing = land_by_file(rows, os.path.join(root, "landing"))
    fields = list(V.QUOTE_RULES.fields)
    # exact repeats are dropped across batches by the streaming deduplication state
    stream = _stream(spark, rows.schema, landing).drop("arrival_group").dropDuplicates()
    out = os.path.join(root, "findings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        prepared = batch.select(
            FO.report_id_from_file("source_file", V.QUOTE_RULES.file_prefix).alias("report_id"),
            "source_file", "row_index", *[T.null_tokens(f).alias(f) for f in fields])
        checks = V.rule_checks(V.QUOTE_RULES, prepared.columns)
        _write_batch(V.validate_rows(prepared, checks, ["report_id", "source_file", "row_index"]),
                     out, batch_id)

    _run(stream, handle, os.path.join(root, "checkpoint"))
    return _read_log(spark, out, "report_id string, source_file string, row_index bigint, "
                                 "rule_order int, category string, issue string, action_request string") \
        .select("report_id", "source_file", "row_index", "rule_order", "category", "issue",
                "action_request")


# ---------------------------------------------------------------- hybrid findings

def stream_hybrid_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep merged findings current as scores arrive; a rescored report's model rows are replaced."""
    root = run_dir(spark, "stream_hybrid_findings")
    scores = load(spark, tables_dir, "label_scores")
    landing = land_by_day(scores, "scored_at", os.path.join(root, "landing"))
    rule_rows = M.tag_rule_rows(PD.text_rule_findings(spark, tables_dir)) \
        .withColumn("report_id", T.first_digit_run("report_id")).where(F.col("report_id").isNotNull())
    rule_rows = rule_rows.persist()
    taxonomy = TX.codes(load(spark, tables_dir, "taxonomy")).persist()
    score_log = os.path.join(root, "scores")
    merged_log = os.path.join(root, "merged")
    versions_log = os.path.join(root, "versions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, score_log, batch_id)
        touched = batch.select(T.first_digit_run("report_id").alias("report_id")) \
            .where(F.col("report_id").isNotNull()).distinct()
        history = spark.read.parquet(score_log).drop("batch", "arrival_day")
        history = history.join(touched, T.first_digit_run(history["report_id"]) == touched["report_id"],
                               "left_semi")
        latest = S.latest_scores(history)
        model_rows = S.thresholded(latest, taxonomy)
        rules = M.pair_with_scored(rule_rows.withColumn("report_id", F.col("report_id").cast("string")),
                                   touched).withColumn("source", F.lit("rules"))
        merged = M.dedupe(M.union_rows(rules, model_rows))
        _write_batch(merged.drop("n_merged"), merged_log, batch_id)
        # every touched report gets a new version, even one left without findings
        _write_batch(touched, versions_log, batch_id)

    _run(_stream(spark, scores.schema, landing).drop("arrival_day"), handle,
         os.path.join(root, "checkpoint"))
    rule_rows.unpersist()
    taxonomy.unpersist()
    merged = spark.read.parquet(merged_log)
    newest = spark.read.parquet(versions_log).groupBy("report_id").agg(F.max("batch").alias("batch"))
    return merged.join(newest, ["report_id", "batch"], "left_semi").select(
        "report_id", "source", "label_code", "issue", "action_request", "category", "confidence")


# ---------------------------------------------------------------- incremental by day

def incremental_findings_upsert(spark: SparkSession, tables_dir: str, n_chunks: int = 8) -> DataFrame:
    """Merge documents day by day into a findings table keyed by (path, rule_order).

    Days are merged in order, several consecutive days per merge; a ledger
    records merged days, so rerunning a merge is a no-op. A newer copy of a
    path replaces all its findings (rules no longer violated disappear), an
    older copy changes nothing, a blank copy leaves no findings.
    """
    root = run_dir(spark, "incremental_findings")
    docs = load(spark, tables_dir, "report_texts").withColumn("day", D.utc_day("received_at"))
    days = [r["day"] for r in docs.select("day").distinct().orderBy("day").collect()]
    ledger = os.path.join(root, "ledger")
    step = max(1, -(-len(days) // n_chunks))
    chunks = [days[i:i + step] for i in range(0, len(days), step)]
    for batch_id, chunk in enumerate(chunks):
        merge_days(spark, docs, chunk, root, batch_id, ledger)
    # a rerun of the last merge must change nothing
    if chunks:
        merge_days(spark, docs, chunks[-1], root, len(chunks) - 1, ledger)
    return current_view(spark, root, "findings").select(
        "path", "report_id", "rule_order", "category", "issue", "action_request",
        F.col("copy_key.received_at").alias("received_at"))


def merge_days(spark: SparkSession, docs: DataFrame, days: list, root: str, batch_id: int,
               ledger: str) -> None:
    """Merge the documents of ``days`` unless the ledger already holds them."""
    if os.path.isdir(ledger):
        done = {r["day"] for r in spark.read.parquet(ledger).collect()}
        days = [d for d in days if d not in done]
    if not days:
        return
    new = docs.where(F.col("day").isin(days))
    if dated := [d for d in days if d is not None]:
        new = new.where(D.in_span("received_at", dated))
    _audit_batch(root)(new.drop("day"), batch_id)
    spark.createDataFrame([(d,) for d in days], "day date").write.mode("append").parquet(ledger)


# ---------------------------------------------------------------- daily intake

def daily_intake_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per UTC day with how many were undecodable, updated as late rows arrive.

    Each batch appends its rows, with a digest in place of the text, and
    recounts only the days it touched from all rows of those days, so a row
    arriving any number of days late still lands in its day, and a repeated
    row counts once.
    """
    root = run_dir(spark, "daily_intake")
    docs = load(spark, tables_dir, "report_texts")
    landing = land_by_day(docs, "received_at", os.path.join(root, "landing"))
    rows_log = os.path.join(root, "rows")
    counts_log = os.path.join(root, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"day": D.utc_day("received_at"), "undecodable": T.is_blank("text"), "text": F.sha2("text", 256)})
        _write_batch(rows, rows_log, batch_id)
        days = rows.select("day").distinct()
        history = spark.read.parquet(rows_log).drop("batch").join(days, "day", "left_semi")
        distinct = history.dropDuplicates()
        counts = distinct.groupBy("day").agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct("path").alias("n_paths"),
            F.count_if("undecodable").alias("n_undecodable"))
        _write_batch(counts, counts_log, batch_id)

    stream = _stream(spark, docs.schema, landing).drop("arrival_day")
    _run(stream, handle, os.path.join(root, "checkpoint"))
    counts = spark.read.parquet(counts_log)
    newest = counts.groupBy("day").agg(F.max("batch").alias("batch"))
    return counts.join(newest, ["day", "batch"], "left_semi").select(
        "day", "n_rows", "n_paths", "n_undecodable")
