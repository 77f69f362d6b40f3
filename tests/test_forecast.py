"""Backtest: forecasts of each series' last year beat carrying the last reading forward."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from portolan.plans import climate, forecast
from portolan.plans.context import Sources


def test_forecast_beats_persistence(spark, data_dir):
    temps = Sources(spark, f"{data_dir}/sf0.01").dim_temperature
    valid = climate.readings(temps)
    w = Window.partitionBy(*forecast.SERIES)
    last = valid.withColumn("_last", F.max("date").over(w))
    history = last.where(F.col("date") <= F.add_months("_last", -12)).drop("_last", "date", "temperature")
    actual = last.where(F.col("date") > F.add_months("_last", -12)).select(
        F.col("City").alias("city"), F.col("Country").alias("country"), F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"), F.col("date").alias("month"), "temperature")
    fc = forecast.temperature_forecast(history).join(actual, ["city", "country", "latitude", "longitude", "month"])
    last_seen = climate.readings(history).withColumn("_r", F.row_number().over(
        Window.partitionBy(*forecast.SERIES).orderBy(F.desc("date")))).where("_r = 1").select(
        F.col("City").alias("city"), F.col("Country").alias("country"), F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"), F.col("temperature").alias("persist"))
    scored = fc.join(last_seen, ["city", "country", "latitude", "longitude"])
    err = scored.agg(F.avg(F.abs(F.col("forecast_temperature") - F.col("temperature"))).alias("f"),
                     F.avg(F.abs(F.col("persist") - F.col("temperature"))).alias("p")).first()
    assert scored.count() > 0
    assert err["f"] < err["p"]


def test_forecast_covers_each_series_for_twelve_months(spark, data_dir):
    temps = Sources(spark, f"{data_dir}/sf0.01").dim_temperature
    out = forecast.temperature_forecast(temps)
    n_series = climate.readings(temps).select(*forecast.SERIES).distinct().count()
    assert out.count() == 12 * n_series
    assert out.where(F.col("forecast_temperature").isNull()).count() == 0
