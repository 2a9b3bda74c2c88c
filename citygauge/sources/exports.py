"""Semicolon-separated bulk exports landed line by line.

Each (run, dataset) export has a header on line 0 that starts with a
byte-order mark.  Cells are separated by ``;`` outside double quotes, quoted
cells double their inner quotes, padding spaces may surround a cell or its
quotes, some lines end in a carriage return and blank lines occur.

The separator and quote are declared by a :class:`Dialect`.  Lines are split
with one JVM regular expression into a cell array, so no Python runs per line; the header of each export is joined back to its lines
by (run, dataset).  That join is planned by Spark: with adaptive execution on,
the header side (one row per export) is broadcast once its real size is known.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


@dataclass(frozen=True)
class Dialect:
    """How an export is written: cell separator and quote character.

    A quoted cell doubles its inner quotes and may be padded with spaces
    outside its quotes.
    """

    sep: str = ";"
    quote: str = '"'

    @property
    def quoted(self) -> str:
        # Runs of non-quotes separated by doubled quotes.  Possessive repeats
        # keep the JVM regex engine from recursing once per repeat.
        q = re.escape(self.quote)
        return f"{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}"

    @property
    def cell(self) -> str:
        # One cell after its separator: plain text and quoted stretches, which
        # may hold separators.  A quote that is never closed is plain text.
        # Lines get a leading separator, so every match consumes one and empty
        # cells are kept.
        s, q = re.escape(self.sep), re.escape(self.quote)
        return f"{s}((?:[^{s}{q}]++|{q}[^{q}]*+{q}|{q})*+)"


SEMICOLON = Dialect()


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def split_cells(line: Column, dialect: Dialect = SEMICOLON) -> Column:
    """Raw cell texts of one line (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(dialect.sep), line), F.lit(dialect.cell), 1)


def clean_cell(cell: Column, dialect: Dialect = SEMICOLON) -> Column:
    """Trim, unquote (doubled quotes become one) and map empty to NULL."""
    t = F.trim(cell)
    quoted = t.rlike(f"^{dialect.quoted}$")
    unquoted = F.replace(
        F.substring(t, 2, F.greatest(F.length(t) - 2, F.lit(0))), F.lit(dialect.quote * 2), F.lit(dialect.quote)
    )
    value = F.when(quoted, unquoted).otherwise(t)
    return F.when(value != "", value)


def clean_header(name: Column) -> Column:
    """Header name: drop a leading BOM, trim, inner spaces -> underscores."""
    return F.regexp_replace(F.trim(F.regexp_replace(name, f"^{BOM}", "")), " ", "_")


def export_rows(lines: DataFrame, dialect: Dialect = SEMICOLON) -> DataFrame:
    """Data lines with their cleaned cells and the header names of their export.

    Columns: run_id, dataset, line_id, line_no, cells (array), names (array).
    Blank lines are skipped; line 0 is the header.
    """
    text = lines.select(
        "run_id", "dataset", "line_id", "line_no", strip_cr(F.col("line")).alias("text")
    ).where(F.col("text") != "")
    header_text = F.regexp_replace(F.col("text"), f"^{BOM}", "")
    headers = text.where(F.col("line_no") == 0).select(
        "run_id",
        "dataset",
        F.transform(split_cells(header_text, dialect), lambda c: clean_header(clean_cell(c, dialect))).alias("names"),
    )
    data = text.where(F.col("line_no") > 0).select(
        "run_id",
        "dataset",
        "line_id",
        "line_no",
        F.transform(split_cells(F.col("text"), dialect), lambda c: clean_cell(c, dialect)).alias("cells"),
    )
    return data.join(headers, on=["run_id", "dataset"], how="inner")


def cell(names: Column, cells: Column, name: str) -> Column:
    """The cell under one header name (NULL when absent or the line is short)."""
    idx = F.array_position(names, name)
    return F.when(idx > 0, F.try_element_at(cells, idx.cast("int")))


def bulk_cells(lines: DataFrame, dialect: Dialect = SEMICOLON) -> DataFrame:
    """Long format: one row per data line and header column."""
    rows = export_rows(lines, dialect)
    return rows.select(
        "run_id",
        "dataset",
        "line_no",
        F.posexplode(F.col("names")).alias("pos", "column_name"),
        "cells",
    ).select(
        "run_id",
        "dataset",
        "line_no",
        "column_name",
        F.try_element_at(F.col("cells"), (F.col("pos") + 1).cast("int")).alias("value"),
    )


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Data lines per (run, dataset): line_no above 0 and not blank."""
    return (
        lines.where((F.col("line_no") > 0) & (strip_cr(F.col("line")) != ""))
        .groupBy("run_id", "dataset")
        .agg(F.count(F.lit(1)).alias("data_lines"))
    )
