"""Structured report records: id normalisation, acceptance and flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import text as T


def record_status(report_id: Column, corrupt: Column) -> Column:
    """'corrupt' for unreadable files, 'no_id' for a non-blank id without digits, else 'ok'."""
    no_digit = ~F.coalesce(report_id.rlike("[0-9]"), F.lit(False))
    return (F.when(corrupt.isNotNull(), F.lit("corrupt"))
             .when(~T.is_blank(report_id) & no_digit, F.lit("no_id"))
             .otherwise(F.lit("ok")))


def normalized_report_id(report_id: Column, source_file: Column) -> Column:
    """First digit run of the id; for a blank id, the last digit run of the file stem."""
    return F.when(T.is_blank(report_id), T.last_digit_run(T.file_stem(source_file))) \
            .otherwise(T.first_digit_run(report_id))


def scan_records(reports: DataFrame) -> DataFrame:
    """Every stored record with ``status`` and ``report_id_num`` (for 'ok' rows)."""
    rid, src = F.col("report_id"), F.col("source_file")
    status = record_status(rid, F.col("corrupt_record"))
    return reports.withColumn("status", status).withColumn(
        "report_id_num", F.when(status == "ok", normalized_report_id(rid, src)))


def accepted_records(reports: DataFrame) -> DataFrame:
    """Records that parsed and carry a usable id, with ``report_id`` as a bigint."""
    return (scan_records(reports).where(F.col("status") == "ok")
            .drop("report_id", "corrupt_record", "status")
            .withColumnRenamed("report_id_num", "report_id"))


def rejected_records(reports: DataFrame) -> DataFrame:
    """Records that cannot be used, with the reason and the raw file content."""
    return (scan_records(reports).where(F.col("status") != "ok")
            .select("source_file", F.col("status").alias("reason"), "report_id", "corrupt_record"))


def flag_keys(records: DataFrame) -> list[str]:
    """Distinct keys of the ``flags`` maps, in order of first appearance.

    Appearance is ordered by source file, then by position within the map.
    Only the key list (a handful of names) reaches the driver.
    """
    keys = (records.select("source_file", F.posexplode("flags").alias("pos", "key", "value"))
                   .groupBy("key").agg(F.min(F.struct("source_file", "pos")).alias("first"))
                   .orderBy("first").collect())
    return [r["key"] for r in keys]


def flatten_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """Lift excerpts and widen the flag map into one boolean column per key."""
    flags = [F.coalesce(F.try_element_at("flags", F.lit(k)), F.lit(False)).alias(f"flag__{k}")
             for k in keys]
    return records.select(
        "source_file", "report_id", "arrival", "departure", "total_time_spent",
        F.coalesce("attributes_filled", F.lit(False)).alias("attributes_filled"),
        F.coalesce(F.col("excerpts.comments"), F.lit("")).alias("comments"),
        F.coalesce(F.col("excerpts.attributes"), F.lit("")).alias("attributes_excerpt"),
        *flags)


def model_text(comments: Column | str, attributes: Column | str) -> Column:
    """The classifier's input text: comments, a space, attributes; stripped."""
    return T.strip(F.concat(F.coalesce(T.col(comments), F.lit("")), F.lit(" "),
                            F.coalesce(T.col(attributes), F.lit(""))))
