"""Builders of the ten lake tables, each a DataFrame-to-DataFrame function.

Arrival tables share one de-duplication: :func:`arrival_survivors` keeps one
row per ``cic_id`` (the first under the other 27 columns ascending, NULLs
last), and the fact table and both per-arrival dimensions are projections of
that same row.  Lookups come from the code-label file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions.dates import sas_date
from portolan.operators.dedup import first_per_key
from portolan.operators.keys import rank_ids, rank_ids_small
from portolan.sources import labels as L


class ColumnCountError(ValueError):
    """A positional rename got a table with the wrong number of columns."""


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename every column by position; any other column count fails."""
    if len(df.columns) != len(names):
        raise ColumnCountError(
            f"expected {len(names)} columns, got {len(df.columns)}: {df.columns}"
        )
    return df.toDF(*names)


def arrivals_renamed(raw: DataFrame) -> DataFrame:
    """Raw arrival records under their readable names; types and rows unchanged."""
    return rename_positional(raw, schemas.ARRIVAL_NAMES)


SURVIVOR_ORDER = schemas.ARRIVAL_NAMES[1:]


def arrival_survivors(renamed: DataFrame) -> DataFrame:
    """One arrival per ``cic_id``: first under the other 27 columns ascending, NULLs last."""
    return first_per_key(renamed, "cic_id", SURVIVOR_ORDER)


def deciding_columns(columns: list[str]) -> list[str]:
    """``cic_id`` and the survivor order up to the last of ``columns``.

    Rows of a ``cic_id`` that are equal in these have the same ``columns``, so
    what follows in the order isn't needed to tell those of the surviving row.
    """
    return ["cic_id", *SURVIVOR_ORDER[: 1 + max(map(SURVIVOR_ORDER.index, columns))]]


def surviving_values(renamed: DataFrame, columns: list[str]) -> DataFrame:
    """``cic_id`` and ``columns`` of the rows that :func:`arrival_survivors` keeps, read from the deciding columns alone."""
    needed = deciding_columns(columns)
    return first_per_key(renamed.select(*needed), "cic_id", needed[1:]).select("cic_id", *columns)


def fact_columns() -> list:
    """The fact table's columns as expressions over renamed arrival rows."""
    return [
        F.col("cic_id"),
        F.col("year"),
        F.col("month"),
        sas_date("arrival_date").alias("arrival_date"),
        sas_date("departure_date").alias("departure_date"),
        F.col("mode"),
        F.col("visatype"),
    ]


def fact_immigration(survivors: DataFrame) -> DataFrame:
    """The fact table: year, month, decoded dates, mode and visa type per arrival."""
    return survivors.select(*fact_columns())


IMMIGRANT_COLUMNS = ["cic_id", "cit", "res", "visa", "age", "occupation", "gender", "address", "INS_number"]
FLIGHT_COLUMNS = ["cic_id", "flight_number", "airline"]

# What the tables with a row per arrival hold of it, once its dates are decoded.
ARRIVAL_TABLES = {
    "fact_immigration": [c for c, _ in schemas.CONTRACTS["fact_immigration"]],
    "dim_immigrants": IMMIGRANT_COLUMNS,
    "dim_flight_details": FLIGHT_COLUMNS,
}


def dim_immigrants(
    survivors: DataFrame, n_buckets: int | None = None, key_sample: DataFrame | None = None
) -> DataFrame:
    """Traveller attributes per arrival with ``id``, the rank of ``cic_id``.

    ``key_sample`` may give the raw ``cic_id`` column, whose distinct values
    are the survivors' ids; the id ranges are then sized from it instead of
    from a second pass over the de-duplicated rows.
    """
    return rank_ids(survivors.select(*IMMIGRANT_COLUMNS), "cic_id", n_buckets=n_buckets, keys_from=key_sample)


def dim_flight_details(
    survivors: DataFrame, n_buckets: int | None = None, key_sample: DataFrame | None = None
) -> DataFrame:
    """Flight number and airline per arrival with ``id``, the rank of ``cic_id``."""
    return rank_ids(survivors.select(*FLIGHT_COLUMNS), "cic_id", n_buckets=n_buckets, keys_from=key_sample)


def dim_countries(entries: DataFrame) -> DataFrame:
    """Country lookup ``(id, code, country)`` from the ``ctrycd`` section."""
    lookup = L.section_lookup(entries, L.COUNTRY_SECTION)
    return rank_ids_small(lookup.select("code", F.col("label").alias("country")), "code")


def dim_cities(entries: DataFrame) -> DataFrame:
    """Port lookup ``(id, code, city, state)`` from the ``$portcd`` section."""
    lookup = L.section_lookup(entries, L.PORT_SECTION)
    return rank_ids_small(lookup.select("code", *L.city_state("label")), "code")


def city_demography(demographics: DataFrame) -> DataFrame:
    """Distinct population rows per city and race, text unchanged."""
    return demographics.select(*[c for c, _ in schemas.CONTRACTS["city_demography"]]).distinct()


def city_stats(demographics: DataFrame) -> DataFrame:
    """Distinct age, household-size and per-race count rows per city."""
    return demographics.select(*[c for c, _ in schemas.CONTRACTS["city_stats"]]).distinct()


def open_us_airports(airports: DataFrame) -> DataFrame:
    """Airports with ``iso_country`` exactly ``US`` and a ``type`` other than ``closed``.

    Both comparisons are case-sensitive, and a NULL type drops the row.
    """
    return airports.where(
        (F.col("iso_country") == "US") & F.col("type").isNotNull() & (F.col("type") != "closed")
    )


def airports_dim(airports: DataFrame) -> DataFrame:
    """Distinct descriptions of open US airports."""
    cols = [c for c, _ in schemas.CONTRACTS["airports_dim"]]
    return open_us_airports(airports).select(*cols).distinct()


def airports_stats(airports: DataFrame) -> DataFrame:
    """Distinct elevation and coordinates of open US airports."""
    cols = [c for c, _ in schemas.CONTRACTS["airports_stats"]]
    return open_us_airports(airports).select(*cols).distinct()


def dim_temperature(temperatures: DataFrame) -> DataFrame:
    """Distinct temperature readings with every source column; no country filter."""
    return temperatures.distinct()
