"""Delimited text sources read by header, every column as text.

Quoting follows RFC 4180, as pandas and most exporters write it: a field
holding the separator or a quote is quoted, and a quote inside it is doubled.

A quoted field may hold line breaks, so by default one task reads a whole
file; exports that are known to have none can be split with
``multi_line=False``.

An empty field is NULL, a quoted empty one is empty text.

Types are never inferred: the lake keeps source text unchanged and each job
reads numbers explicitly where it needs them.  Columns are taken by name,
because a declared CSV schema would bind by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.sources import storage
from portolan.sources.tables import require_columns

NEVER_WRITTEN = "\0"  # as text for NULL, so that quoted empty fields stay texts


def read_csv(
    spark: SparkSession, path: str | list[str], sep: str = ",", required: list[str] | None = None, multi_line: bool = True
) -> DataFrame:
    """A headed CSV file or folder, or files with the same header, as strings; ``required`` columns are selected by name."""
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NEVER_WRITTEN)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return require_columns(df, required, str(path)) if required else df


def read_csv_drop_index(
    spark: SparkSession, path: str, sep: str = ",", required: list[str] | None = None, multi_line: bool = True
) -> DataFrame:
    """A headed CSV export whose first column is a row index; the index is dropped.

    Such exports (a pandas frame written with its index) have an empty first
    header field.  The index is dropped by position, so its values never
    matter.
    """
    df = read_csv(spark, path, sep, multi_line=multi_line)
    df = df.drop(df.columns[0])
    return require_columns(df, required, path) if required else df


NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"


def read_typed_csv(spark: SparkSession, files: list[str], columns: list[tuple[str, str]]) -> DataFrame:
    """The rows of headed CSV ``files`` as ``columns``, names with the type ``double`` or ``string``.

    Every file is read by its own header, so files may order their columns
    differently and have others besides.  A file without one of the columns
    fails at once; text that is no number, in a column of numbers, fails the
    job that reads it.
    """
    names = [name for name, _ in columns]
    headers: dict[str, list[str]] = {}
    for file, header in storage.first_lines(spark, files).items():
        headers.setdefault(header, []).append(file)

    def typed(name: str, kind: str) -> Column:
        text = F.col(name)
        if kind == "string":
            return text
        wrong = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), text)).cast("double")
        return F.when(text.isNull() | text.rlike(NUMBER), text.cast("double")).otherwise(wrong).alias(name)

    parts = [read_csv(spark, same, required=names).select(*[typed(*c) for c in columns]) for same in headers.values()]
    return reduce(DataFrame.unionByName, parts)
