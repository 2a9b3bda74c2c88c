"""Readers for text files that the jobs write or receive: CSV and JSON.

CSV files may start with a byte-order mark, end lines in CRLF, hold blank
lines and pad cells with spaces; Spark's CSV reader handles the first three,
and the padding is trimmed by option.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


class MissingColumns(ValueError):
    """A table or file lacks a column that a job requires."""


def clean_headers(df: DataFrame) -> DataFrame:
    """Trim column names and turn inner spaces into underscores."""
    return df.toDF(*[c.lstrip("\ufeff").strip().replace(" ", "_") for c in df.columns])


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Read CSV with a header; cells are trimmed and quotes doubled inside.

    With a schema, columns are matched by header name: their order and additional
    columns change nothing, and a missing one is refused.  Without a schema every
    column is text.  Header names are cleaned either way.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("multiLine", multiline)
    )
    text = clean_headers(reader.csv(path))
    return text if schema is None else by_header(text, schema, [f.name for f in schema])


def by_header(text: DataFrame, schema: StructType, required: list[str]) -> DataFrame:
    """Text columns as the typed, possibly nested, columns of a schema.

    A nested column stands under its dotted name, such as ``fields.c_ar``.  Columns
    that are neither present nor ``required`` are null, and so are empty cells.
    """
    missing = [name for name in required if name not in text.columns]
    if missing:
        raise MissingColumns(f"missing required columns: {', '.join(missing)}")

    def column(name: str, kind: DataType) -> Column:
        if isinstance(kind, StructType):
            return F.struct(*[column(f"{name}.{f.name}", f.dataType).alias(f.name) for f in kind])
        if name not in text.columns:
            return F.lit(None).cast(kind)
        return F.nullif(F.col(f"`{name}`"), F.lit("")).try_cast(kind)

    return text.select(*[column(f.name, f.dataType).alias(f.name) for f in schema])


def read_raw_csv(spark: SparkSession, path: str, schema: StructType, required: list[str]) -> DataFrame:
    """Raw records saved as CSV: cells stay as they are, line breaks and blanks included."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
    return by_header(clean_headers(reader.csv(path)), schema, required)


def read_json_or_csv(
    spark: SparkSession, json_path: str, csv_path: str, schema: StructType, sep: str = ",", array: bool = True
) -> DataFrame:
    """Read flat JSON records, or the CSV copy when the JSON is absent.

    ``array`` reads files holding one JSON array of records; otherwise files
    hold one record per line (as Spark's JSON writer produces).
    """
    try:
        return spark.read.schema(schema).option("multiLine", array).json(json_path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
    return read_csv_table(spark, csv_path, schema, sep=sep)
