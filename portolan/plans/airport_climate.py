"""Monthly climate of airports, from the nearest place with temperature readings.

Airports and places become points on the unit sphere, in cubic cells of
several sizes.  A place in the same cell gives each airport a first, rough
distance; whatever is nearer lies in one of the few cells that this distance
reaches.  So both steps join on cells, and no airport is paired with every
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.text import number_or_null
from portolan.operators.joins import small_side
from portolan.plans.climate import readings
from portolan.session import shared_folder

EARTH_RADIUS_KM = 6371.0
SPAN = 2.5  # edge of the one cell of level 0, which holds the whole sphere; each level halves it
FINEST = 12  # cells of about 4 km
CELL = ["level", "cx", "cy", "cz"]


def degrees(text: Column, positive: str, negative: str, limit: float) -> Column:
    """Text such as ``40.99N`` as signed degrees; NULL where it can't be read or exceeds ``limit``."""
    plain = F.trim(text)
    value = number_or_null(F.regexp_extract(plain, rf"^([0-9.]+)[{positive}{negative}]$", 1))
    return F.when(value <= limit, F.when(F.endswith(plain, F.lit(negative)), -value).otherwise(value))


def place_normals(dim_temperature: DataFrame) -> DataFrame:
    """Mean temperature over all years per position (``lat``, ``lon``) and calendar month."""
    return (
        readings(dim_temperature)
        .select(
            degrees(F.col("Latitude"), "N", "S", 90.0).alias("lat"),
            degrees(F.col("Longitude"), "E", "W", 180.0).alias("lon"),
            F.month("date").alias("calendar_month"),
            "temperature",
        )
        .where("lat is not null and lon is not null")
        .groupBy("lat", "lon", "calendar_month")
        .agg(F.avg("temperature").alias("mean_temperature"), F.count(F.lit(1)).alias("n_readings"))
    )


def _on_sphere(df: DataFrame, prefix: str) -> DataFrame:
    """Add the unit vector of ``lat`` and ``lon`` as three columns."""
    lat, lon = F.radians("lat"), F.radians("lon")
    vector = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return df.withColumns({prefix + axis: value for axis, value in vector.items()})


def _cell(value: Column) -> Column:
    """Number of the cell of the row's ``level`` that holds a coordinate."""
    return F.floor((value + 1) / SPAN * F.pow(F.lit(2.0), F.col("level")))


def _in_cells(df: DataFrame, prefix: str) -> DataFrame:
    """Each row once per level, with its cell there."""
    levels = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    return levels.withColumns({f"c{axis}": _cell(F.col(prefix + axis)) for axis in "xyz"})


def _chord() -> Column:
    """Straight distance between airport and place in units of the radius."""
    return F.sqrt(sum(((F.col(f"a{c}") - F.col(f"p{c}")) ** 2 for c in "xyz"), F.lit(0.0)))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``ident``, ``lat``, ``lon`` and ``distance_km`` of the place nearest to each airport.

    ``points`` has ``ident``, ``lat`` and ``lon``, ``places`` different ``lat``
    and ``lon``.  Distances are great circles; places less than a millimetre
    apart in distance tie, and the smaller latitude, then longitude, wins.
    """
    cells = _in_cells(_on_sphere(places, "p"), "p")
    one_each = cells.groupBy(*CELL).agg(F.min(F.struct("px", "py", "pz")).alias("place")).select(*CELL, "place.*")
    airports = _on_sphere(points, "a").select("ident", "ax", "ay", "az")
    rough = _in_cells(airports, "a").join(small_side(one_each), CELL)
    reach = rough.groupBy("ident", "ax", "ay", "az").agg((F.min(_chord()) + 1e-9).alias("reach"))
    # The finest level at which the reach touches two cells in each direction at most.
    level = F.floor(F.log2(SPAN / 2 / F.col("reach")))
    around = reach.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(FINEST), level)).cast("int"))
    for axis in "xyz":
        low, high = (_cell(F.col(f"a{axis}") + side * F.col("reach")) for side in (-1, 1))
        around = around.withColumn(f"c{axis}", F.explode(F.sequence(low, high)))
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), _chord() / 2))
    return (
        around.join(small_side(cells), CELL)
        .withColumn("km", km)
        .groupBy("ident")
        .agg(F.min(F.struct(F.round("km", 6).alias("rounded"), "lat", "lon", "km")).alias("best"))
        .select("ident", "best.lat", "best.lon", F.col("best.km").alias("distance_km"))
    )


def airport_climate(points: DataFrame, dim_temperature: DataFrame) -> DataFrame:
    """One row per airport and calendar month in which its nearest place has readings.

    The normals, one row per place and month, are checkpointed, so that the
    readings are aggregated once.
    """
    shared_folder(points.sparkSession)
    normals = place_normals(dim_temperature).checkpoint()
    nearest = nearest_places(points, normals.select("lat", "lon").distinct())
    return nearest.join(small_side(normals), ["lat", "lon"]).select(
        "ident", "calendar_month", "distance_km", "mean_temperature", "n_readings"
    )
