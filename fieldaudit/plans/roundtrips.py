"""Exports that must read back unchanged: structured records as JSON, the training table as CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from fieldaudit.operators import extraction as X
from fieldaudit.plans import dataset as PDS
from fieldaudit.plans import documents as PD
from fieldaudit.runtime import run_dir

STRUCTURED_SCHEMA = ST.StructType([
    ST.StructField("path", ST.StringType()),
    ST.StructField("report_id", ST.StringType()),
    ST.StructField("arrival", ST.StringType()),
    ST.StructField("departure", ST.StringType()),
    ST.StructField("total_time_spent", ST.StringType()),
    ST.StructField("attributes_filled", ST.BooleanType()),
    ST.StructField("flags", ST.MapType(ST.StringType(), ST.BooleanType())),
    ST.StructField("excerpts", ST.StructType([ST.StructField("comments", ST.StringType()),
                                              ST.StructField("attributes", ST.StringType())])),
])

TRAINING_CSV_SCHEMA = "report_id bigint, source_file string, comments string, " \
                      "attributes_excerpt string, label_list string"

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "encoding": "UTF-8", "lineSep": "\n"}


def write_structured(records: DataFrame, path: str) -> None:
    """UTF-8 JSON lines, one object per record, nulls written explicitly."""
    records.write.mode("error").option("ignoreNullFields", "false").json(path)


def read_structured(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STRUCTURED_SCHEMA).option("encoding", "UTF-8").json(path)


def structured_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured records written as JSON and read back with the record schema."""
    records = X.structured_records(PD.document_fields(spark, tables_dir))
    path = os.path.join(run_dir(spark, "structured_json"), "records")
    write_structured(records, path)
    return read_structured(spark, path)


def write_training_csv(table: DataFrame, path: str) -> None:
    """Headered CSV; label lists joined by ';', a null list as an empty cell."""
    out = table.select("report_id", "source_file", "comments", "attributes_excerpt",
                       F.array_join("label_list", ";").alias("label_list"))
    # an empty list is written as a quoted empty string, a null list as an empty cell
    out.write.mode("error").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.schema(TRAINING_CSV_SCHEMA).options(**CSV_OPTIONS) \
        .option("emptyValue", "").option("nullValue", None).csv(path)
    lst = F.col("label_list")
    return raw.withColumn(
        "label_list",
        F.when(lst.isNull(), F.lit(None).cast("array<string>"))
         .when(lst == "", F.array().cast("array<string>"))
         .otherwise(F.split(lst, ";")))


def export_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table written as CSV and read back."""
    table = PDS.training_inputs(spark, tables_dir)
    path = os.path.join(run_dir(spark, "training_csv"), "table")
    write_training_csv(table, path)
    return read_training_csv(spark, path)
