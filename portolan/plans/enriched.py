"""The wide analytics table: every arrival with what is known of its country and port."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.joins import small_side
from portolan.plans import airports, analytics, climate, demography
from portolan.plans.context import Sources


def _plain(column: str) -> Column:
    return F.lower(F.trim(column))


def port_profiles(src: Sources) -> DataFrame:
    """One row per port: city, state, the city's people and airports, and a map of usual temperatures by month."""
    ports = src.dim_cities.select(F.col("code").alias("port"), F.col("city").alias("port_city"), F.col("state").alias("port_state"))
    cities = demography.city_totals(src.demographics).groupBy(
        _plain("city").alias("_city"), _plain("state_code").alias("_state")
    ).agg(F.max("total_population").alias("city_population"), F.max("foreign_born").alias("city_foreign_born"))
    near = airports.airports_for_ports(src.open_us_airports, src.dim_cities).groupBy(
        F.col("port_code").alias("port")
    ).agg(F.countDistinct("ident").alias("n_airports"))
    normals = climate.temperature_for_port_cities(src.dim_temperature, src.dim_cities).groupBy(
        F.col("port_code").alias("port")
    ).agg(F.map_from_entries(F.collect_list(F.struct("calendar_month", "mean_temperature"))).alias("temperatures"))
    return (
        ports.join(cities, (_plain("port_city") == F.col("_city")) & (_plain("port_state") == F.col("_state")), "left")
        .drop("_city", "_state")
        .join(near, "port", "left")
        .join(normals, "port", "left")
    )


def arrivals_enriched(spark: SparkSession, src: Sources, path: str) -> DataFrame:
    """Write one row per arrival with country, port and the port city's people, airports and climate.

    Everything about a port is gathered in one small table first, so each
    arrival meets two lookups and no arrival is repeated or lost.
    """
    ports_path = f"{path.rstrip('/')}-ports"
    port_profiles(src).write.parquet(ports_path)
    ports = small_side(spark.read.parquet(ports_path).withColumnRenamed("port", "_port"))
    wide = analytics.decode(src.arrival_facts, "res", src.country_codes, "country").join(
        ports, F.col("port") == F.col("_port"), "left"
    )
    wide.select(
        "cic_id",
        "arrival_date",
        "country",
        "port",
        "port_city",
        "port_state",
        "city_population",
        "city_foreign_born",
        F.coalesce("n_airports", F.lit(0)).cast("bigint").alias("n_airports"),
        F.try_element_at("temperatures", F.month("arrival_date")).alias("usual_temperature"),
    ).write.parquet(path)
    return spark.read.parquet(path)
