"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.session import run_folder

WHITE_SPACE = " \t\n\x0b\f\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda body re-evaluates outer expressions for every element; binding
    the value to a lambda variable first avoids that.
    """
    return F.transform(F.array(value), body)[0]


def trimmed(text: Column) -> Column:
    """``text`` without ASCII white space at its ends; NULL becomes empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; NULL has none."""
    return let(
        trimmed(text),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(
            F.split(t, r"[\x20\x09-\x0D]+")
        ),
    )


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def run_hashes(items: Column, size: int) -> Column:
    """One 64-bit hash for each run of ``size`` items of an array, by position.

    Hashes of runs of 1, 2, 4, ... items are joined in pairs, the last pair
    overlapping, so a run of any length costs few steps.  Fewer items than
    ``size`` give no run.
    """

    def joined(hashes: Column, shift: int) -> Column:
        return let(
            hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + F.lit(shift))))
        )

    runs, length = F.transform(items, lambda x: F.xxhash64(x)), 1
    while length < size:
        shift = min(length, size - length)
        runs, length = joined(runs, shift), length + shift
    return let(runs, lambda r: F.slice(r, F.lit(1), F.greatest(F.size(r) - (size - 1), F.lit(0))))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Cuts the lineage, so a lost executor costs no more than the tasks it ran.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
