"""Repeatable surrogate keys.

An id is the 1-based rank of a natural key in ascending order, so ids run
from 1 to n without gaps and never depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_ids(
    df: DataFrame,
    key: str,
    id_col: str = "id",
    n_buckets: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Prepend ``id_col``, the 1-based rank of numeric, unique ``key`` (NULL and NaN last).

    A global ``row_number`` would pull every row into one task.  Instead the
    key range is cut at approximate quantiles into ``n_buckets`` ranges (a
    bounded list of literals, so a recomputed task sees the same buckets),
    rows are numbered inside their range in parallel, and each range adds the
    row count of the ranges before it, taken from a table of one row per
    range.  ``n_buckets`` defaults to four times
    ``spark.sql.shuffle.partitions``, so buckets spread evenly over tasks.

    ``keys_from`` may name a cheaper frame whose distinct ``key`` values are
    exactly those of ``df`` (such as the raw key column before
    de-duplication).  The range bounds are sampled from it and the rows per
    range counted from its distinct keys, a one-column shuffle, so ``df``
    itself is read once, by the numbering pass.
    """
    bucketed_of = _key_ranges(keys_from if keys_from is not None else df, key, n_buckets)
    bucketed = bucketed_of(df)
    counted = bucketed if keys_from is None else bucketed_of(keys_from.select(key).distinct())
    return add_range_starts(_number(bucketed, key), counted, id_col).select(id_col, *df.columns)


def _key_ranges(sample: DataFrame, key: str, n_buckets: int | None) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``_bucket``, the range of ``key``, to a frame; ranges have about equal shares of ``sample``."""
    if n_buckets is None:
        n_buckets = 4 * int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(1, n_buckets)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    # The error in rank must stay well below a range's share of the rows.
    error = min(0.001, 1 / (4 * n_buckets))
    bounds = sample.select(F.col(key).cast("double").alias(key)).approxQuantile(key, probs, error) if probs else []
    splits = [float("-inf"), *sorted({b for b in bounds if b == b}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_k", outputCol="_bucket", handleInvalid="keep")

    def bucketed_of(frame: DataFrame) -> DataFrame:
        keyed = frame.withColumn("_k", F.coalesce(F.col(key).cast("double"), F.lit(float("nan"))))
        return bucketizer.transform(keyed).drop("_k")

    return bucketed_of


def _number(bucketed: DataFrame, key: str) -> DataFrame:
    within = Window.partitionBy("_bucket").orderBy(F.col(key).asc_nulls_last())
    return bucketed.withColumn("_number", F.row_number().over(within))


def number_in_ranges(df: DataFrame, key: str, keys_from: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``df`` with ``_bucket`` and ``_number``, from which :func:`add_range_starts` makes ids, and ``_repeated``.

    For rows that are written before their ids are needed: the rows per range
    are then counted in what was written.  ``_repeated`` is true where the row
    before has the same key, so uniqueness can be checked there too.
    """
    within = Window.partitionBy("_bucket").orderBy(F.col(key).asc_nulls_last())
    same = F.lag(F.struct(key)).over(within).eqNullSafe(F.struct(key))  # in a struct, since NULL is a key too
    return _number(_key_ranges(keys_from, key, n_buckets)(df), key).withColumn("_repeated", same)


def add_range_starts(numbered: DataFrame, counted: DataFrame, id_col: str = "id") -> DataFrame:
    """``numbered`` with ``id_col``: ``_number`` after all rows that ``counted`` has in earlier ranges."""
    counts = counted.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the global window below sees few rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(starts), "_bucket").withColumn(
        id_col, (F.col("_number") + F.col("_offset")).cast("bigint")
    )


def rank_ids_small(df: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Prepend the 1-based rank of ``key`` for a lookup of bounded size.

    Used for code lists parsed from the label file, whose size is fixed; the
    single ordered window runs over those few hundred rows only.
    """
    w = Window.orderBy(F.col(key).asc_nulls_last())
    return df.select(F.row_number().over(w).cast("bigint").alias(id_col), *df.columns)
