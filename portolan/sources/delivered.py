"""The lake's sources as they are delivered: CSV exports and the code-label text file.

City demographics come with ``;`` between fields and their own headings,
airport codes and temperatures with ``,``.  Each reader returns the columns
that the Parquet sources of the same name have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.sources.csv import read_csv
from portolan.sources.tables import require_columns

# Headings of the demographics export, in the order of DEMOGRAPHIC_COLUMNS.
DEMOGRAPHIC_HEADINGS = [
    "City", "State", "Median Age", "Male Population", "Female Population",
    "Total Population", "Number of Veterans", "Foreign-born",
    "Average Household Size", "State Code", "Race", "Count",
]


def label_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a code-label file, numbered from 0.

    The file is read as one value, so that its lines keep their order; it
    describes code lists and does not grow with the arrivals.
    """
    text = F.regexp_replace("value", r"\r?\n\z", "")
    return spark.read.text(path, wholetext=True).select(F.posexplode(F.split(text, r"\r?\n"))).select(
        F.col("pos").cast("bigint").alias("line_no"), F.col("col").alias("line")
    )


def demographics(spark: SparkSession, path: str) -> DataFrame:
    """City demographics from a ``;``-separated export."""
    return read_csv(spark, path, ";", DEMOGRAPHIC_HEADINGS).toDF(*schemas.DEMOGRAPHIC_COLUMNS)


def airports(spark: SparkSession, path: str) -> DataFrame:
    """Airport codes from a ``,``-separated export."""
    return read_csv(spark, path, required=schemas.AIRPORT_COLUMNS)


def temperatures(spark: SparkSession, path: str) -> DataFrame:
    """Temperature readings from a ``,``-separated export, every column kept."""
    df = read_csv(spark, path)
    require_columns(df, ["Country"], path)
    return df
