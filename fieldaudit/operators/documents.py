"""Decoded report documents: one current copy per path, split into auditable and quarantined."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.functions import text as T


def copy_order() -> list[Column]:
    """Which copy of a path counts: latest received, an error report first, then greatest text."""
    return [F.col("received_at").desc_nulls_last(),
            F.col("decode_error").isNotNull().desc(),
            F.col("text").desc_nulls_last()]


def latest_copies(docs: DataFrame) -> DataFrame:
    """One row per path: its current copy.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated uploads of one path are cut map-side and only one
    row per path and partition crosses the network.
    """
    w = Window.partitionBy("path").orderBy(*copy_order())
    return (docs.withColumn("_copy", F.row_number().over(w))
                .where(F.col("_copy") == 1).drop("_copy"))


def with_copy_marks(docs: DataFrame) -> DataFrame:
    """Add what tells copies apart once their text is gone: a digest, and why a copy can't be audited."""
    reason = F.when(F.col("text").isNull(), F.lit("decode_failed")).when(T.is_blank("text"), F.lit("blank_text"))
    return docs.withColumns({"text_digest": F.coalesce(F.md5("text"), F.lit("")), "reason": reason})


def pick_current(extracted: DataFrame, docs: DataFrame) -> DataFrame:
    """The current copy of each path among rows extracted from ``docs``, which carry its copy marks.

    Only the short extracted rows are shuffled. Where several texts of one path
    arrived at the same moment, which should be rare, those paths' documents
    are read again to find the greatest text, as :func:`latest_copies` does.
    """
    latest = Window.partitionBy("path").orderBy(*copy_order()[:2])
    rows = extracted.withColumn("_rank", F.rank().over(latest)).where(F.col("_rank") == 1).drop("_rank")
    tied = rows.groupBy("path").agg(F.min("text_digest").alias("a"), F.max("text_digest").alias("b")).where("a <> b").select("path")
    if not tied.isEmpty():
        chosen = with_copy_marks(latest_copies(docs.join(tied, "path", "left_semi"))).select("path", F.col("text_digest").alias("_chosen"))
        rows = rows.join(chosen, "path", "left").where("_chosen is null or _chosen = text_digest").drop("_chosen")
    return rows.dropDuplicates(["path"])


def undecodable(docs: DataFrame) -> Column:
    """True when a copy has no usable text (decoding failed or left only white space)."""
    return T.is_blank("text")


def auditable(docs: DataFrame) -> DataFrame:
    """Current copies that carry text."""
    return latest_copies(docs).where(~undecodable(docs))


def quarantined(docs: DataFrame) -> DataFrame:
    """Current copies without usable text, with the decoder's message and a reason."""
    return (latest_copies(docs).where(undecodable(docs))
            .select("path",
                    F.when(F.col("text").isNull(), F.lit("decode_failed"))
                     .otherwise(F.lit("blank_text")).alias("reason"),
                    "decode_error", "received_at"))


def in_span(ts: Column | str, days: list[datetime.date]) -> Column:
    """True for times from the start of the first to the end of the last of ``days``, in UTC.

    A plain range: Parquet skips row groups and pages outside it, as most are
    where documents are stored in the order of their arrival.
    """
    start = lambda day: F.timestamp_seconds(F.lit((day - datetime.date(1970, 1, 1)).days * 86_400))
    return (T.col(ts) >= start(min(days))) & (T.col(ts) < start(max(days) + datetime.timedelta(days=1)))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(T.col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
