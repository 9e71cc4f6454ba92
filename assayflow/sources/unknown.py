"""Delimited files whose columns are not known in advance.

Each upload's first line names its columns; their types are found from the values.  One
aggregate over all files tells for each column which types fit every value, so files of any size and
number are typed in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.sinks.tables import overwrite_table
from assayflow.sources.uploads import NULL_TOKEN, header_names, headers, is_blank, line_text

WHOLE = r"-?(?:0|[1-9][0-9]*)"  # a needless leading zero makes it text
INTEGER = rf"^{WHOLE}\z"
DECIMAL = rf"^{WHOLE}(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)\z"
TEXT = "STRING"


def fitting_types(value: Column) -> dict[str, Column]:
    """Whether a text is a value of each type, the narrowest type first."""
    integer = value.rlike(INTEGER) & value.try_cast("bigint").isNotNull()
    return {"BIGINT": integer, "DOUBLE": integer | value.rlike(DECIMAL), "BOOLEAN": F.lower(value).isin("true", "false")}


def split_lines(lines: DataFrame) -> DataFrame:
    """``upload_id, line_no, line, fields, width`` of every line after its file's header that is not blank.

    Fields are separated by tabs and lose their commas; ``width`` is the header's number of fields.
    """
    first = headers(lines).select("upload_id", "header_line_no", F.size(F.split("header_text", "\t", -1)).alias("width"))
    text = line_text(F.col("line"))
    records = lines.where(~is_blank(text)).select("upload_id", "line_no", "line", F.split(F.translate(text, ",", ""), "\t", -1).alias("fields"))
    return records.join(first, "upload_id").where("line_no > header_line_no").drop("header_line_no")


def column_types(lines: DataFrame, records: DataFrame) -> DataFrame:
    """``upload_id, position, column_name, column_type, filled`` for every column of every file.

    ``records`` are its lines with as many fields as the header.  Empty fields and ``NA`` are no values; a column's type is the first
    of BIGINT, DOUBLE and BOOLEAN that fits all its values, else STRING, also for a column without values.
    """
    value = F.col("value")
    cells = (records.select("upload_id", F.posexplode("fields").alias("position", "value"))
             .where(~value.isin("", NULL_TOKEN)).withColumn("position", F.col("position") + 1))
    fits = fitting_types(value)
    found = cells.groupBy("upload_id", "position").agg(
        F.count(F.lit(1)).alias("filled"), *[F.every(fit).alias(name) for name, fit in fits.items()])
    narrowest = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in fits], F.lit(TEXT))
    return header_names(lines).join(found, ["upload_id", "position"], "left").select(
        "upload_id", "position", "column_name", narrowest.alias("column_type"), F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))


def load_unknown_files(lines: DataFrame, namespace: str) -> DataFrame:
    """Store the files in ``lines`` and return ``column_types`` of all their columns.

    Writes ``<namespace>.unknown_columns``, ``unknown_records`` and ``unknown_quarantine``, the lines whose number of
    fields differs from the header's.  ``file_records`` reads a file back with its types.
    """
    spark, split = lines.sparkSession, split_lines(lines)
    whole = F.size("fields") == F.col("width")
    overwrite_table(split.where(whole).select("upload_id", "line_no", "fields"), f"{namespace}.unknown_records")
    overwrite_table(split.where(~whole).select("upload_id", "line_no", "line"), f"{namespace}.unknown_quarantine")
    overwrite_table(column_types(lines, spark.table(f"{namespace}.unknown_records")), f"{namespace}.unknown_columns")
    return spark.table(f"{namespace}.unknown_columns")


def file_records(spark: SparkSession, namespace: str, upload_id: int) -> DataFrame:
    """The records of one stored file as a table with its own column names and types, after ``line_no``.

    A column without a name, or with that of an earlier one, gets its position added.
    """
    columns = spark.table(f"{namespace}.unknown_columns").where(F.col("upload_id") == upload_id).orderBy("position").collect()
    values, taken = [], {"line_no"}
    for column in columns:
        name = column.column_name if column.column_name and column.column_name.lower() not in taken else f"{column.column_name}_{column.position}"
        taken.add(name.lower())
        text = F.element_at("fields", column.position)
        values.append(F.when(~text.isin("", NULL_TOKEN), text).cast(column.column_type).alias(name))
    records = spark.table(f"{namespace}.unknown_records").where(F.col("upload_id") == upload_id)
    return records.select("line_no", *values)
