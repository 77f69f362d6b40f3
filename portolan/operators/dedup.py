"""De-duplication operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = 2**27  # bits for hashes of repeated keys


def distinct_rows(df: DataFrame) -> DataFrame:
    """Fully equal rows kept once; NULLs compare equal."""
    return df.distinct()


def may_repeat(df: DataFrame, key: list[str]) -> DataFrame:
    """``df`` with ``_again``: true for every row whose ``key`` others have too, and for few other rows.

    Hashes of the repeated keys are marked in a bitmap of ``MARKS`` bits, 16 MB
    at most, which is broadcast however many keys repeat.  Only the key columns
    are shuffled for it.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(MARKS)) + 1
    marks = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(place.alias("_place"))
        .groupBy(F.bitmap_bucket_number("_place").alias("_part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    again = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    joined = df.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_part"), "left")
    return joined.select(*[df[f"`{c}`"] for c in df.columns], again.alias("_again"))


def _first_rows(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row of each ``key`` under ``order``.

    Rows whose key stands once stay where they are and need none of the order
    columns.  The others are shuffled on ``key``, with a per-partition top-1
    before the shuffle (Spark's window group limit), so repeats are dropped
    map-side.
    """
    marked = may_repeat(df, key)
    w = Window.partitionBy(*key).orderBy(*order)
    chosen = marked.where("_again").withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return marked.where("not _again").unionByName(chosen).drop("_again")


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the first under ``order`` ascending, NULLs last.

    The choice is a total function of the row values, hence repeatable under
    any partitioning and after a task is retried.
    """
    return _first_rows(df, [key], [F.col(c).asc_nulls_last() for c in order])


def latest_per_key(df: DataFrame, key: str | list[str], by: list, tie_order: list[str]) -> DataFrame:
    """One row per ``key``, a column or several: the largest ``by`` value (NULL loses), then ``tie_order`` ascending."""
    order = [*[c.desc_nulls_last() for c in by], *[F.col(c).asc_nulls_last() for c in tie_order]]
    return _first_rows(df, [key] if isinstance(key, str) else key, order)
