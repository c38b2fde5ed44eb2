"""Scans of the raw input files: form CSVs, structured JSON, label text and findings CSVs.

Each scan takes a folder or glob and names the ``source_file`` of every row: its
file's path, or the value of a ``source_file=...`` folder around it. Many small CSV
files may also be bundled into one, with their names in a ``source_file`` column.
So may many JSON files, as CSV with their names and whole ``content``.

CSV files may differ in the order and choice of their columns: all are read by
position in one scan, and the first row of each names its cells. Rows and lines are
numbered by their place in the source file, however Spark splits or packs files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as ST

#: Columns that a CSV file can have; one with more fails the scan.
MAX_COLUMNS = 40

CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: A structured record as its file holds it; ids may be written as numbers and flags as text.
RECORD_SCHEMA = ("report_id string, arrival string, departure string, total_time_spent string, attributes_filled boolean, "
                 "flags map<string,string>, excerpts struct<comments:string,attributes:string>")

FINDING_TYPES = {"report_id": "string", "row_index": "bigint", "rule_order": "int", "category": "string", "label_code": "string",
                 "issue": "string", "action_request": "string", "confidence": "double", "sloppiness_score": "double"}


def source_name(df: DataFrame) -> Column:
    """Where a row comes from: its ``source_file=`` folder, or else its file's path."""
    return F.col("source_file").cast("string") if "source_file" in df.columns else F.col("_metadata.file_path")


def row_cells(names: list[str]) -> Column:
    """The cells of a row as an array that ends with the last one that is not null."""
    width = F.greatest(F.lit(0), *[F.when(F.col(name).isNotNull(), F.lit(i)) for i, name in enumerate(names, 1)])
    return F.slice(F.array(*names), 1, width)


def scan_csv(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """``source_file``, ``position`` (from 0 per source file) and ``fields`` as strings, null where a file lacks the column.

    A CSV file is read by one task, and its rows stay together for naming and
    numbering. They are sorted there, so each carries only the cells that it has,
    and its file's path once.
    A bundled source file must lie in one physical file.
    """
    cells = ST.StructType([ST.StructField(f"_c{i}", ST.StringType()) for i in range(MAX_COLUMNS + 1)])
    raw = spark.read.schema(cells).options(**CSV_OPTIONS, header="false").csv(path)
    folder_name = [source_name(raw).alias("_name")] if "source_file" in raw.columns else []
    rows = raw.select(*folder_name, F.col("_metadata.file_path").alias("_file"),
                      F.monotonically_increasing_id().alias("_at"), row_cells(cells.names).alias("_cells"))
    in_file = Window.partitionBy("_file").orderBy("_at")
    too_wide = F.raise_error(F.concat(F.lit(f"more than {MAX_COLUMNS} columns: "), F.col("_file"))).cast("array<string>")
    header = F.when(F.size("_first") > MAX_COLUMNS, too_wide).otherwise(
        F.transform("_first", lambda name: F.regexp_replace(name, "^\ufeff", "")))
    rows = (rows.select("*", F.first("_cells").over(in_file).alias("_first"), F.row_number().over(in_file).alias("_row"))
                .where("_row > 1").withColumn("_header", header))

    def cell(name: str) -> Column:
        return F.try_element_at("_cells", F.nullif(F.array_position("_header", name), F.lit(0)).cast("int"))

    named = rows.select("_file", "_at", F.coalesce(cell("source_file"), "_name" if folder_name else "_file").alias("source_file"),
                        F.struct(*[cell(f).alias(f) for f in fields]).alias("_fields"))
    place = F.row_number().over(Window.partitionBy("_file", "source_file").orderBy("_at")) - 1
    return named.select("source_file", place.cast("long").alias("position"), "_fields.*")


def scan_forms(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Form rows as written: ``source_file``, ``row_index`` and the form's ``fields``, nothing stripped or nulled."""
    return scan_csv(spark, path, fields).withColumnRenamed("position", "row_index")


def write_bundles(contents: DataFrame, path: str) -> None:
    """Write whole files, as ``source_file`` and ``content``, into few physical ones."""
    contents.select("source_file", "content").write.options(**CSV_OPTIONS).option("emptyValue", '""').option("header", "true").csv(path)


def scan_bundles(spark: SparkSession, path: str) -> DataFrame:
    """``source_file`` and ``content`` of every bundled file, as they were written."""
    rows = spark.read.schema("source_file string, content string").options(**CSV_OPTIONS, header="true", enforceSchema="false").csv(path)
    return rows.select("source_file", F.coalesce("content", F.lit("")).alias("content"))


def parse_records(contents: DataFrame) -> DataFrame:
    """One record per file ``content``; ``corrupt_record`` has it as it is where that is no JSON object."""
    valid = F.json_object_keys("content").isNotNull()
    rows = contents.select("source_file", F.when(valid, F.from_json("content", RECORD_SCHEMA)).alias("record"),
                           F.when(~valid, F.col("content")).alias("corrupt_record"))
    return rows.select("source_file", "record.*", "corrupt_record").withColumn(
        "flags", F.transform_values("flags", lambda _, said: said.try_cast("boolean")))


def scan_structured(spark: SparkSession, path: str) -> DataFrame:
    """One record per JSON file; ``corrupt_record`` has the raw content where that is no JSON object, also when empty."""
    raw = spark.read.text(path, wholetext=True)
    found = parse_records(raw.select(source_name(raw).alias("source_file"), F.col("value").alias("content")))
    # Spark lists files of no length but never reads them
    names = [name.replace("file:///", "file:/", 1) for name in raw.inputFiles()]
    listed = spark.createDataFrame([(name,) for name in names], "source_file string")
    empty = listed.join(raw.select(F.regexp_replace("_metadata.file_path", "^file:///", "file:/").alias("source_file")), "source_file", "left_anti")
    return found.unionByName(empty.withColumn("corrupt_record", F.lit("")), allowMissingColumns=True)


def scan_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no, line``: every line of the label files, numbered from 0."""
    raw = spark.read.text(path, lineSep="\n")
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("id"))
    lines = raw.select(source_name(raw).alias("file"), place.alias("_at"), F.col("value").alias("line"))
    number = F.row_number().over(Window.partitionBy("file").orderBy("_at")) - 1
    return lines.select("file", number.cast("long").alias("line_no"), "line")


def scan_findings(spark: SparkSession, path: str) -> DataFrame:
    """Findings that any job wrote as CSV, under one typed layout; empty where ``path`` has no file."""
    try:
        found = scan_csv(spark, path, [*FINDING_TYPES])
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "source_file string, " + ", ".join(f"{c} {t}" for c, t in FINDING_TYPES.items()))
    return found.select("source_file", *[F.col(c).try_cast(t).alias(c) for c, t in FINDING_TYPES.items()])
