"""City temperature analyses over the de-duplicated readings.

Readings count only when ``AverageTemperature`` is a number and ``dt`` a
``yyyy-MM-dd`` date.  Joins to arrivals or ports always go through small
per-key aggregates, never through one row per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.dates import iso_date
from portolan.functions.text import in_aliases, is_us_country, number_or_null
from portolan.operators.joins import small_side


def readings(dim_temperature: DataFrame) -> DataFrame:
    """Valid readings: ``date`` and ``temperature`` added, other columns kept."""
    return (
        dim_temperature.withColumn("date", iso_date("dt"))
        .withColumn("temperature", number_or_null("AverageTemperature"))
        .where(F.col("date").isNotNull() & F.col("temperature").isNotNull())
    )


def unified_country(c="Country"):
    """Country as given, except any United States spelling becomes ``United States``."""
    return F.when(is_us_country(c), F.lit("United States")).otherwise(F.col(c))


def country_temperature_monthly(dim_temperature: DataFrame) -> DataFrame:
    """Mean temperature per country and month, United States spellings unified."""
    return (
        readings(dim_temperature)
        .groupBy(unified_country().alias("country"), F.col("date").alias("month"))
        .agg(
            F.avg("temperature").alias("mean_temperature"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


def city_temperature_by_decade(dim_temperature: DataFrame) -> DataFrame:
    """Mean temperature per city, country and decade."""
    decade = (F.floor(F.year("date") / 10) * 10).cast("int")
    return (
        readings(dim_temperature)
        .groupBy(F.col("City").alias("city"), F.col("Country").alias("country"), decade.alias("decade"))
        .agg(
            F.avg("temperature").alias("mean_temperature"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


def temperature_missing_readings(dim_temperature: DataFrame) -> DataFrame:
    """Readings without a temperature, per country."""
    return dim_temperature.groupBy(F.col("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("AverageTemperature").isNull()).alias("n_missing"),
    ).withColumn("missing_share", F.col("n_missing") / F.col("n_rows"))


def temperature_country_spellings(temperatures: DataFrame, aliases) -> DataFrame:
    """Distinct lower-cased Country values over all rows, with counts and alias flags."""
    lowered = F.lower("Country")
    return temperatures.groupBy(lowered.alias("country_lower")).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).withColumn("is_us_alias", in_aliases("country_lower", aliases))


def temperature_for_port_cities(dim_temperature: DataFrame, cities: DataFrame) -> DataFrame:
    """Monthly normals (all years) of the United States cities that have a port of entry."""
    us = readings(dim_temperature).where(is_us_country("Country"))
    per_city_month = us.groupBy(
        F.lower(F.trim("City")).alias("_city"), F.month("date").alias("calendar_month")
    ).agg(F.sum("temperature").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    ports = small_side(
        cities.where(F.col("state").isNotNull()).select(
            F.col("code").alias("port_code"), F.lower(F.trim("city")).alias("_port_city")
        )
    )
    joined = per_city_month.join(ports, per_city_month["_city"] == ports["_port_city"])
    return joined.groupBy("port_code", F.col("calendar_month").cast("int").alias("calendar_month")).agg(
        (F.sum("_sum") / F.sum("_n")).alias("mean_temperature"),
        F.sum("_n").cast("bigint").alias("n_readings"),
    )


def arrivals_with_origin_climate(
    by_country: DataFrame, dim_temperature: DataFrame, first_year: int = 1984, last_year: int = 2013
) -> DataFrame:
    """Known-country arrival counts beside the country's mean temperature in that calendar month."""
    recent = readings(dim_temperature).where(F.year("date").between(first_year, last_year))
    normals = recent.groupBy(
        F.lower(F.trim("Country")).alias("_country"), F.month("date").alias("_month")
    ).agg(F.avg("temperature").alias("origin_mean_temperature"))
    known = by_country.where(F.col("country").isNotNull())
    cond = (F.lower(F.trim(known["country"])) == normals["_country"]) & (
        known["month"] == normals["_month"]
    )
    return known.join(normals, cond, "left").select(
        "year", "month", "country", "number_of_arrivals", "origin_mean_temperature"
    )
