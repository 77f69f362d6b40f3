"""City demographics: one row per city before any state total.

The source repeats a city's totals on each of its race rows and sometimes
holds a second, differing copy, so every total first reduces to one value
per city (the largest integer reading), and only then sums per state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.text import int_or_null

CITY_FIELDS = [
    "total_population", "male_population", "female_population",
    "number_of_veterans", "foreign_born",
]


def city_totals(demographics: DataFrame) -> DataFrame:
    """One row per (trimmed city name, state code) with the largest integer of each total."""
    return demographics.groupBy(
        F.trim("city_name").alias("city"), F.col("state_code")
    ).agg(*[F.max(int_or_null(c)).alias(c) for c in CITY_FIELDS])


def demography_by_state(totals: DataFrame) -> DataFrame:
    """State sums of city totals, each city counted once."""
    return totals.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.sum("total_population").cast("bigint").alias("total_population"),
        F.sum("male_population").cast("bigint").alias("male_population"),
        F.sum("female_population").cast("bigint").alias("female_population"),
        F.sum("number_of_veterans").cast("bigint").alias("veterans"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
    )


def race_counts_by_state(demographics: DataFrame) -> DataFrame:
    """Population of each race per state: largest count per city and race, summed."""
    per_city = demographics.groupBy(
        F.trim("city_name").alias("city"), "state_code", "race"
    ).agg(F.max(int_or_null("race_count")).alias("race_count"))
    return per_city.groupBy("state_code", "race").agg(
        F.sum("race_count").cast("bigint").alias("population")
    )


def foreign_born_share(totals: DataFrame) -> DataFrame:
    """Share of each city's population born abroad."""
    tp, fb = F.col("total_population"), F.col("foreign_born")
    return totals.select(
        "city",
        "state_code",
        "total_population",
        "foreign_born",
        F.when(tp.isNotNull() & fb.isNotNull() & (tp != 0), fb / tp).alias("share"),
    )
