"""Hand-made label files: repair, parse, and keep each report's current label list.

Label files arrive as raw lines (``file``, ``line_no``, ``line``). Parsing is
columnar: the header of each file decides the delimiter and the positions
of the id and code columns, and every data line is parsed with Spark's CSV
reader expression under both delimiters, picking the one its file uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import text as T

LABEL_COLUMN_NAMES = ("label_codes", "labels", "codes")
ID_COLUMN = "report_id"


def repair_line(line: Column) -> Column:
    """Strip white space, a leading byte-order mark and carriage returns; unwrap quoted lines."""
    s = T.strip(F.regexp_replace(T.strip(line), "^\ufeff", ""))
    wrapped = s.startswith('"') & s.endswith('"') & (F.length(s) >= 2)
    return F.when(wrapped, F.substring(s, F.lit(2), F.length(s) - 2)).otherwise(s)


def _fields(line: Column, sep: str, width: int) -> Column:
    parsed = F.from_csv(line, ", ".join(f"c{i} STRING" for i in range(width)), {"sep": sep})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def _fields_by(sep: Column, line: Column, width: int) -> Column:
    return F.when(sep == ";", _fields(line, ";", width)).otherwise(_fields(line, ",", width))


def header_width(cleaned: DataFrame) -> int:
    """The most fields that any file's header line can hold."""
    separators = F.greatest(*[F.regexp_count("line", F.lit(s)) for s in ",;"])
    return (cleaned.where(F.col("line_no") == 0).agg(F.max(separators)).first()[0] or 0) + 1


def split_codes(codes: Column) -> Column:
    """Codes split on ';', stripped, blanks dropped; order and repeats kept; null → []."""
    parts = F.transform(F.split(F.coalesce(codes, F.lit("")), ";"), lambda x: T.strip(x))
    return F.filter(parts, lambda x: x != "")


def file_layouts(cleaned: DataFrame, width: int) -> DataFrame:
    """Per file: delimiter and 1-based positions of the id and code columns (0 = absent).

    The delimiter is ';' when the header holds more ';' than ','.
    """
    line = F.col("line")
    sep = F.when(F.regexp_count(line, F.lit(";")) > F.regexp_count(line, F.lit(",")),
                 F.lit(";")).otherwise(F.lit(","))
    names = _fields_by(sep, line, width)
    code_pos = F.coalesce(*[F.nullif(F.array_position(names, n), F.lit(0))
                            for n in LABEL_COLUMN_NAMES], F.lit(0))
    return (cleaned.where(F.col("line_no") == 0)
                   .select("file", sep.alias("sep"),
                           F.array_position(names, ID_COLUMN).cast("int").alias("id_pos"),
                           code_pos.cast("int").alias("code_pos")))


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """One row per data line: ``file, line_no, report_id (bigint), label_list``.

    The per-file layout joins back on ``file``; adaptive execution broadcasts
    it when its measured size is small and shuffles it otherwise. A file
    without a header, an id column or any known code column fails the job.
    """
    cleaned = (lines.select("file", "line_no", repair_line(F.col("line")).alias("line"))
                    .where(F.col("line") != ""))
    width = header_width(cleaned)
    data = cleaned.where(F.col("line_no") > 0).join(file_layouts(cleaned, width), "file", "left") \
                  .fillna(0, ["id_pos", "code_pos"])
    fields = _fields_by(F.col("sep"), F.col("line"), width)
    missing_column = (F.col("id_pos") == 0) | (F.col("code_pos") == 0)
    raw_id = F.when(F.col("id_pos") > 0, F.try_element_at(fields, F.col("id_pos")))
    raw_codes = F.when(F.col("code_pos") > 0, F.try_element_at(fields, F.col("code_pos")))
    return data.select(
        "file", "line_no",
        F.when(missing_column,
               F.raise_error(F.concat(F.lit("label file lacks a report_id or code column: "),
                                      F.col("file"))).cast("long"))
         .otherwise(T.first_digit_run(raw_id)).alias("report_id"),
        split_codes(raw_codes).alias("label_list"))


def latest_assignment(parsed: DataFrame) -> DataFrame:
    """Per report id, the label list of its last line by (file, line_no), and its line count."""
    return (parsed.where(F.col("report_id").isNotNull())
                  .groupBy("report_id")
                  .agg(F.max_by("label_list", F.struct("file", "line_no")).alias("label_list"),
                       F.count(F.lit(1)).alias("n_lines")))
