"""Reading the raw source tables of the lake by name.

Every source sits as ``<root>/<name>.parquet``; ``root`` may be any Hadoop
file-system URI.  Columns are selected by name, so a source may carry extra
columns in any order, and a missing required column fails before any work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan import schemas


class MissingColumnsError(ValueError):
    """A source lacks columns that a job selects by name."""


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` with exactly one separator."""
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: list[str], what: str) -> DataFrame:
    """Select ``required`` by name, in that order; fail when any is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}")
    return df.select(*[df[f"`{c}`"] for c in required])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet directory or file with its stored schema."""
    return spark.read.parquet(path)


def read_source(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """One raw source table under ``root`` restricted to ``columns`` by name."""
    return require_columns(read_parquet(spark, table_path(root, name)), columns, name)


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records: 28 columns with their delivered names."""
    return read_source(spark, root, "arrivals", [n for n, _ in schemas.RAW_ARRIVAL_COLUMNS])


def label_lines(spark: SparkSession, root: str) -> DataFrame:
    """The code-label description file, one row per line (``line_no``, ``line``)."""
    return read_source(spark, root, "label_lines", schemas.LABEL_LINE_COLUMNS)


def demographics(spark: SparkSession, root: str) -> DataFrame:
    """City demographics, every column as text."""
    return read_source(spark, root, "demographics", schemas.DEMOGRAPHIC_COLUMNS)


def airports(spark: SparkSession, root: str) -> DataFrame:
    """Airport codes, every column as text."""
    return read_source(spark, root, "airports", schemas.AIRPORT_COLUMNS)


def temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Monthly city land temperatures, every source column kept in source order."""
    df = read_parquet(spark, table_path(root, "temperatures"))
    require_columns(df, ["Country"], "temperatures")
    return df
