"""Consecutive numbers for the rows of a written table, without sorting or shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_positions(table: DataFrame) -> DataFrame:
    """``table``, read from Parquet files, with ``position``: from 0, in the order of its files and their rows.

    A row's place in its file is metadata of the read, so the numbers stay the
    same if a task runs again.  The window runs over one row per file.
    """
    placed = table.select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return (
        placed.join(F.broadcast(firsts), "_file")
        .withColumn("position", F.col("_first") + F.col("_row"))
        .drop("_file", "_row", "_first")
    )
