"""The dashboard's drill-down table of arrival counts, from a written lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans.analytics import decode
from portolan.sources import storage
from portolan.sources.labels import numeric_lookup
from portolan.sources.tables import read_parquet, table_path

KEYS = ["year", "month", "country", "visatype"]
LEVELS = ["all", *KEYS]


def arrival_levels(fact: DataFrame, immigrants: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals and departures at five levels, each finer by one of ``KEYS`` than the one before.

    Columns finer than a row's level are NULL.  Arrivals are counted per
    residence code first, so only that small result is decoded and rolled up.
    """
    arrivals = fact.select("cic_id", "year", "month", "visatype", "departure_date").join(
        immigrants.select("cic_id", "res"), "cic_id", "left"
    )
    per_code = arrivals.groupBy("year", "month", "res", "visatype").agg(
        F.count(F.lit(1)).alias("n"), F.count("departure_date").alias("departed")
    )
    return count_levels(per_code, countries)


def count_levels(per_code: DataFrame, countries: DataFrame) -> DataFrame:
    """The levels of :func:`arrival_levels` from arrivals ``n`` and departures ``departed`` per month, residence code and visa type."""
    decoded = decode(per_code, "res", numeric_lookup(countries, "country"), "country")
    rolled = decoded.rollup(*KEYS).agg(
        F.bit_count(F.grouping_id()).alias("coarser_by"),
        F.sum("n").alias("number_of_arrivals"),
        F.sum("departed").alias("n_departed"),
    )
    level = F.get(F.array(*[F.lit(x) for x in LEVELS]), len(KEYS) - F.col("coarser_by"))
    return rolled.select(level.alias("level"), *KEYS, "number_of_arrivals", "n_departed")


def refresh_dashboard(spark: SparkSession, lake_root: str, dashboard_path: str) -> DataFrame:
    """Write the drill-down table of the lake at ``lake_root``; an earlier one is replaced when it is complete."""
    names = ("fact_immigration", "dim_immigrants", "dim_countries")
    levels = arrival_levels(*[read_parquet(spark, table_path(lake_root, n)) for n in names])
    storage.replace_table(levels, dashboard_path)
    return read_parquet(spark, dashboard_path)
