"""SQL over a lake written earlier, with its tables open under their own names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan import schemas
from portolan.sources import storage
from portolan.sources.tables import table_path

ARRIVALS_BY_COUNTRY_AND_AIRLINE = """
SELECT f.year, f.month, c.country, d.airline, COUNT(*) AS number_of_arrivals
FROM fact_immigration AS f
JOIN dim_immigrants AS i ON f.cic_id = i.cic_id
JOIN dim_flight_details AS d ON f.cic_id = d.cic_id
JOIN (
    SELECT TRY_CAST(code AS DOUBLE) AS code, MIN_BY(country, code) AS country
    FROM dim_countries GROUP BY TRY_CAST(code AS DOUBLE)
) AS c ON i.res = c.code
GROUP BY f.year, f.month, c.country, d.airline
"""


def open_lake(spark: SparkSession, lake_root: str) -> SparkSession:
    """A session in which the tables of the lake at ``lake_root`` are views; the caller's own views stay apart."""
    session = spark.newSession()
    for table in schemas.LAKE_TABLES:
        path = table_path(lake_root, table)
        if storage.exists(spark, path):
            session.read.parquet(path).createOrReplaceTempView(table)
    return session


def lake_sql(spark: SparkSession, lake_root: str, statement: str = ARRIVALS_BY_COUNTRY_AND_AIRLINE) -> DataFrame:
    """The answer to a SQL ``statement`` over the lake at ``lake_root``; only the lake is read."""
    return open_lake(spark, lake_root).sql(statement)
