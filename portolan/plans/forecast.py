"""Monthly temperature forecasts per city series.

A series is one (City, Country, Latitude, Longitude): the source holds some
city names twice with different coordinates.  The forecast for the months
after a series' last reading is its recent climate normal for that calendar
month plus the anomaly of its last year of readings, damped with the
horizon.  Every step is a grouped aggregate or an equi-join on the series
key, so the work spreads over series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.plans.climate import readings

SERIES = ["City", "Country", "Latitude", "Longitude"]


def temperature_forecast(
    dim_temperature: DataFrame,
    horizon: int = 12,
    history_years: int = 30,
    anomaly_months: int = 12,
    damping: float = 0.85,
) -> DataFrame:
    """``horizon`` monthly forecasts after each series' last reading.

    Columns: ``city, country, latitude, longitude, month`` (first day of the
    forecast month), ``horizon`` (1 = the month after the last reading),
    ``forecast_temperature`` and ``n_normal_readings`` (readings behind the
    calendar-month normal).
    """
    r = readings(dim_temperature).select(*SERIES, "date", "temperature")
    last = r.groupBy(*SERIES).agg(F.max("date").alias("last_date"))
    recent = r.join(last, SERIES).where(F.col("date") > F.add_months("last_date", -12 * history_years))
    normals = recent.groupBy(*SERIES, F.month("date").alias("cal_month")).agg(
        F.avg("temperature").alias("normal"), F.count(F.lit(1)).alias("n_normal_readings")
    )
    latest = recent.where(F.col("date") > F.add_months("last_date", -anomaly_months))
    anomaly = (
        latest.withColumn("cal_month", F.month("date"))
        .join(normals, [*SERIES, "cal_month"])
        .groupBy(*SERIES)
        .agg(F.avg(F.col("temperature") - F.col("normal")).alias("anomaly"))
    )
    ahead = last.select(
        *SERIES, "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).withColumn("month", F.add_months("last_date", F.col("horizon")))
    ahead = ahead.withColumn("cal_month", F.month("month"))
    joined = ahead.join(normals, [*SERIES, "cal_month"], "left").join(anomaly, SERIES, "left")
    forecast = F.col("normal") + F.coalesce(F.col("anomaly"), F.lit(0.0)) * F.pow(
        F.lit(damping), F.col("horizon")
    )
    return joined.select(
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
        "month",
        F.col("horizon").cast("int").alias("horizon"),
        forecast.alias("forecast_temperature"),
        F.coalesce(F.col("n_normal_readings"), F.lit(0)).cast("bigint").alias("n_normal_readings"),
    )


def arrivals_forecast(by_country: DataFrame, horizon: int = 3) -> DataFrame:
    """Monthly arrivals of each country, forecast as those of the same month a year before.

    Covers the last ``horizon`` known months, held out to compare with their
    counts, and as many after them.  Months without arrivals count 0; groups
    that name no calendar month are left out.
    """
    year, number = F.col("year").try_cast("int"), F.col("month").try_cast("int")
    named = by_country.where((year == F.col("year")) & (number == F.col("month")) & year.between(1, 9999) & number.between(1, 12))
    monthly = named.select(
        "country", F.make_date(year, number, F.lit(1)).alias("month"), F.col("number_of_arrivals").alias("n")
    )
    last = monthly.select(F.max("month")).scalar()
    known = monthly.groupBy("country").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("known"))
    months = F.sequence(F.add_months(last, 1 - horizon), F.add_months(last, horizon), F.expr("interval 1 month"))

    def count(month):
        return F.coalesce(F.try_element_at("known", month), F.lit(0))

    return known.select("country", "known", F.explode(months).alias("month")).select(
        "country",
        "month",
        (F.col("month") <= last).alias("held_out"),
        F.when(F.col("month") <= last, count(F.col("month"))).alias("n_arrivals"),
        count(F.add_months("month", -12)).cast("double").alias("forecast"),
    )
