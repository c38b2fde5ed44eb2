"""The complaint-code taxonomy and the 0/1 label columns derived from it.

The taxonomy is a fixed, small dimension (a few dozen codes at most), so
its code list is read to the driver to name columns, and it is broadcast
when joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def codes(taxonomy: DataFrame) -> DataFrame:
    """One row per distinct code: the row with the lowest position describes it."""
    best = F.min(F.struct("position", "issue", "action")).alias("best")
    return taxonomy.groupBy("code").agg(best).select(
        "code", "best.position", "best.issue", "best.action")


def code_list(taxonomy: DataFrame) -> list[str]:
    """Distinct codes ordered by their lowest position."""
    return [r["code"] for r in codes(taxonomy).orderBy("position", "code").collect()]


def multi_hot_columns(labels: Column | str, code_names: list[str]) -> list[Column]:
    """One int column per code: 1 when the list holds that code exactly."""
    lst = F.col(labels) if isinstance(labels, str) else labels
    return [F.coalesce(F.array_contains(lst, F.lit(c)), F.lit(False)).cast("int").alias(c)
            for c in code_names]


def unknown_count(labels: Column | str, code_names: list[str]) -> Column:
    """Occurrences of codes outside the taxonomy, repeats included."""
    lst = F.col(labels) if isinstance(labels, str) else labels
    known = F.array(*[F.lit(c) for c in code_names])
    return F.size(F.filter(F.coalesce(lst, F.array().cast("array<string>")),
                           lambda x: ~F.array_contains(known, x))).cast("int")


def is_code_name(name: str) -> bool:
    """Label columns are named in capitals: a cased letter and no lower-case letter."""
    return name.isupper()


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean")


def label_column_report(table: DataFrame) -> DataFrame:
    """Upper-case columns with their place in the table and whether all values are 0/1."""
    spark = table.sparkSession
    candidates = [(i, c, t) for i, (c, t) in enumerate(table.dtypes) if is_code_name(c)]
    checks = []
    for _, c, t in candidates:
        ok = F.col(c).isNull() | F.col(c).cast("double").isin(0.0, 1.0) if t in _NUMERIC \
            else F.col(c).isNull()
        checks.append(F.coalesce(F.bool_and(ok), F.lit(True)).alias(c))
    flags = table.agg(*checks).first() if checks else None
    rows = [(c, i, bool(flags[c])) for i, c, _ in candidates]
    return spark.createDataFrame(rows, "column_name string, column_order int, is_label boolean")


def trainable(table: DataFrame, min_positives: int = 1) -> DataFrame:
    """Label columns with at least ``min_positives`` positives, in column order."""
    spark = table.sparkSession
    report = [r for r in label_column_report(table).orderBy("column_order").collect() if r["is_label"]]
    if not report:
        raise ValueError("the table has no label column")
    sums = table.agg(*[F.coalesce(F.sum(r["column_name"]), F.lit(0)).cast("long")
                       .alias(r["column_name"]) for r in report]).first()
    kept = [(r["column_name"], sums[r["column_name"]]) for r in report
            if sums[r["column_name"]] >= min_positives]
    if not kept:
        raise ValueError(f"no label has at least {min_positives} positive(s)")
    rows = [(c, i, n) for i, (c, n) in enumerate(kept)]
    return spark.createDataFrame(rows, "label_code string, label_order int, positives bigint")


def labelled(table: DataFrame) -> DataFrame:
    """Rows with at least one positive label, with ``n_labels``."""
    names = [c for c in table.columns if is_code_name(c)]
    total = F.lit(0)
    for c in names:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return table.withColumn("n_labels", total.cast("int")).where(F.col("n_labels") > 0)
