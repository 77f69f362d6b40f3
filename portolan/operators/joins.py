"""Join helpers: size-checked broadcast, numeric code lookups and range joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is ever broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``limit_rows`` rows.

    The count is one small job over the lookup itself.  Beyond the limit the
    side is returned unmarked and Spark plans a shuffle join instead.
    """
    n = df.limit(limit_rows + 1).count()
    return F.broadcast(df) if n <= limit_rows else df


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    lookup_key: str,
    how: str = "left",
    limit_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a code column of ``df`` to a lookup keyed by ``lookup_key``.

    The lookup must hold at most one row per key, so a left join never adds
    rows.  It is broadcast when its size is within ``limit_rows``.
    """
    side = small_side(lookup, limit_rows)
    return df.join(side, key == side[lookup_key], how)


def range_join(
    points: DataFrame,
    at: str,
    ranges: DataFrame,
    start: str,
    end: str,
    block: int = 4096,
) -> DataFrame:
    """Inner join each point to the ranges with ``start < at < end`` (integer keys).

    Both sides are bucketed into blocks of ``block`` positions and joined on
    the block number, so the join is an equi-join that Spark can shuffle and
    parallelise; each range is repeated once per block it spans.
    """
    b = F.lit(block)
    spans = ranges.withColumn(
        "_block",
        F.explode(F.sequence(F.floor(F.col(start) / b), F.floor(F.col(end) / b))),
    )
    keyed = points.withColumn("_block", F.floor(F.col(at) / b))
    joined = keyed.join(spans, "_block").where(
        (F.col(at) > F.col(start)) & (F.col(at) < F.col(end))
    )
    return joined.drop("_block")
