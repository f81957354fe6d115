"""File sources and sinks at the edges of the zones.

* JSON inputs: one top-level array per file (the export format) or JSON
  Lines, told apart file by file and read under a declared schema with FAILFAST, so a non-boolean flag
  or a non-integer id stops the load instead of being guessed. A multi-line
  array cannot be split, so its parallelism is the file count; JSON Lines
  split freely.
* Raw landing: JSON Lines folders with explicit nulls.
* CSV exports: a header, ``True``/``False`` booleans, times in a fixed
  format, NULL as an empty field, and quotes only where a value holds a
  comma, quote or line break (inner quotes doubled). Values are formatted to
  text by Spark expressions first, so the writer only quotes.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_FILE = 500_000
"""Rows of an exported file at most: CSV with quoted line breaks and compressed files are read by one task each."""

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def json_forms(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """The JSON files at ``path`` that hold one array (True), and those with an object per line (False).

    Only an array has a line that begins with a bracket, as no line of objects does. Files without text are left out.
    """
    form = spark.read.text(path).groupBy("_metadata.file_path").agg(F.bool_or(F.col("value").rlike(r"^\s*\[")).alias("array"))
    forms: dict[bool, list[str]] = {True: [], False: []}
    for row in form.collect():
        forms[row.array].append(unquote(row.file_path))
    return forms


def read_json(spark: SparkSession, path: str, schema: T.StructType, array_per_file: bool | None = None) -> DataFrame:
    """Records of JSON files under ``schema``; fails on a value of the wrong type.

    A file holds one array or an object per line. Unless ``array_per_file`` says which, every file is read
    in its own form; this takes a look at the text of all files first.
    """
    forms = json_forms(spark, path) if array_per_file is None else {array_per_file: [path]}
    records = spark.createDataFrame([], schema)
    for array, paths in forms.items():
        if paths:
            reader = spark.read.schema(schema).option("multiLine", str(array).lower()).option("mode", "FAILFAST")
            records = records.unionByName(reader.json(paths))
    return records


def write_json_arrays(df: DataFrame, path: str, rows_per_file: int = 100_000, compression: str = "none") -> None:
    """Write ``df`` as files that each hold one JSON array of objects; NULL fields are written as null."""
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    (
        df.select(record.alias("record"), F.floor(F.monotonically_increasing_id() / rows_per_file).alias("file"))
        .groupBy("file")
        .agg(F.concat(F.lit("["), F.array_join(F.collect_list("record"), ",\n"), F.lit("]")).alias("value"))
        .select("value")
        .write.option("maxRecordsPerFile", 1)
        .text(path, compression=compression)
    )


def write_json_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    """Replace ``path`` with JSON Lines part files; NULL fields are written as null."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false").option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.json(path, compression=compression)


def csv_text(column: str, data_type: T.DataType, time_format: str) -> Column:
    """A column as the text the CSV exports write (NULL stays NULL)."""
    c = F.col(column)
    if isinstance(data_type, T.BooleanType):
        return F.when(c, "True").when(~c, "False")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, time_format)
    return c.cast("string")


def csv_ready(df: DataFrame, time_format: str) -> DataFrame:
    """``df`` with every column formatted as CSV text, names and order kept."""
    return df.select(*[csv_text(f.name, f.dataType, time_format).alias(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, time_format: str, rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> None:
    """Replace ``path`` with a CSV export of ``df`` (see the module notes)."""
    # The writer quotes a line that begins with the comment character, so that is one no text has.
    writer = csv_ready(df, time_format).write.mode("overwrite").options(**CSV_OPTIONS).option("comment", "\u0001")
    writer.option("maxRecordsPerFile", rows_per_file).csv(path, compression=compression)


def csv_field(value: Column) -> Column:
    """One CSV field: empty for NULL, quoted (inner quotes doubled) when needed."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(value.rlike('[,"\\r\\n]'), quoted).otherwise(value)


def read_csv_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Data records of a CSV export as their text lines (column ``line``), header excluded.

    Records are parsed with Spark's CSV reader (so a quoted line break stays
    inside its record) and each is rendered back to its line.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    records = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return records.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in columns]).alias("line"))


PROCESSED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss+00:00"
SUMMARY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
