"""Analyses of open US airports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.text import int_or_null, number_or_null
from portolan.operators.joins import small_side


def us_airports_by_region_type(open_us: DataFrame) -> DataFrame:
    """Distinct open US airports per region and type."""
    return open_us.groupBy("iso_region", "type").agg(
        F.count_distinct("ident").alias("n_airports")
    )


def airport_elevation_by_region(open_us: DataFrame) -> DataFrame:
    """Lowest, highest and mean elevation per region over readable integer elevations."""
    rows = (
        open_us.select("ident", "iso_region", "elevation_ft")
        .distinct()
        .withColumn("_elev", int_or_null("elevation_ft").try_cast("int"))
        .where(F.col("_elev").isNotNull())
    )
    return rows.groupBy("iso_region").agg(
        F.count(F.lit(1)).alias("n_airports"),
        F.min("_elev").cast("int").alias("min_elevation_ft"),
        F.max("_elev").cast("int").alias("max_elevation_ft"),
        F.avg("_elev").alias("mean_elevation_ft"),
    )


def airports_for_ports(open_us: DataFrame, cities: DataFrame) -> DataFrame:
    """Open US airports in the city and state of each domestic port of entry.

    City and region are compared trimmed and case-insensitively; the port
    list comes from the label file and is broadcast after a size check.
    """
    ports = small_side(
        cities.where(F.col("state").isNotNull()).select(
            F.col("code").alias("port_code"),
            F.lower(F.trim("city")).alias("_city"),
            F.lower(F.trim(F.concat(F.lit("US-"), F.col("state")))).alias("_region"),
        )
    )
    keyed = open_us.select(
        "ident",
        "name",
        "type",
        F.lower(F.trim("municipality")).alias("_m"),
        F.lower(F.trim("iso_region")).alias("_r"),
    )
    joined = keyed.join(ports, (keyed["_m"] == ports["_city"]) & (keyed["_r"] == ports["_region"]))
    return joined.select("port_code", "ident", "name", "type").distinct()


def airport_points(stats: DataFrame) -> DataFrame:
    """``ident, lon, lat`` from ``"longitude, latitude"`` texts; the smallest parsable text per ident.

    One aggregate per ident (the minimum of ``(text, lon, lat)``), so copies
    of one airport fold map-side and no join on ``ident`` is needed.
    """
    parts = F.split("coordinates", ",")
    parsed = stats.select(
        "ident",
        "coordinates",
        number_or_null(F.get(parts, 0)).alias("lon"),
        number_or_null(F.get(parts, 1)).alias("lat"),
    ).where(
        (F.size(parts) == 2) & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    first = parsed.groupBy("ident").agg(F.min(F.struct("coordinates", "lon", "lat")).alias("_p"))
    return first.select("ident", F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Struct ``(d, i, x, y)`` of the nearest centre by squared degrees; ties to the lower index."""
    arr = F.array(
        *[
            F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"), F.lit(i).alias("i"))
            for i, (x, y) in enumerate(centres)
        ]
    )
    dists = F.transform(
        arr,
        lambda c: F.struct(
            ((c["x"] - F.col("lon")) ** 2 + (c["y"] - F.col("lat")) ** 2).alias("d"),
            c["i"].alias("i"),
            c["x"].alias("x"),
            c["y"].alias("y"),
        ),
    )
    return F.array_min(dists)


def airport_clusters(
    points: DataFrame, k: int = 20, seed: int = 7, tol: float = 1e-7
) -> DataFrame:
    """Cluster airports into at most ``k`` groups by longitude and latitude.

    Spark ML's distributed k-means gives the starting centres; Lloyd rounds
    then continue, as many as it takes, until no centre moves by more than
    ``tol`` degrees, so each airport ends nearest to its own centre.  Centres are at most ``k``
    literals in the assignment expression, so points are never paired with
    centres by a join, and each round brings only ``k`` means to the driver.
    """
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.limit(1).count() == 0:
            return points.select(
                "ident",
                F.lit(None).cast("int").alias("cluster"),
                F.lit(None).cast("double").alias("centre_longitude"),
                F.lit(None).cast("double").alias("centre_latitude"),
            ).limit(0)
        vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(cached)
        model = KMeans(k=k, seed=seed, maxIter=10, tol=1e-4).fit(vec)
        centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
        while True:
            means = (
                cached.select(_nearest(centres)["i"].alias("i"), "lon", "lat")
                .groupBy("i")
                .agg(F.avg("lon").alias("x"), F.avg("lat").alias("y"))
                .orderBy("i")
                .collect()
            )
            new = [(r["x"], r["y"]) for r in means]
            old = [centres[r["i"]] for r in means]
            centres = new
            if len(new) == len(old) and all(
                abs(a[0] - b[0]) <= tol and abs(a[1] - b[1]) <= tol for a, b in zip(new, old)
            ):
                break
    finally:
        cached.unpersist()
    best = _nearest(centres)
    return points.select(
        "ident",
        best["i"].cast("int").alias("cluster"),
        best["x"].alias("centre_longitude"),
        best["y"].alias("centre_latitude"),
    )
