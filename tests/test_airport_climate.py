"""Nearest places against a brute-force search over all of them, on invented positions."""

import math
import random

from portolan.plans import airport_climate


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_places_equal_a_search_over_all(spark):
    draw = random.Random(4)
    places = {(round(draw.uniform(-90, 90), 2), round(draw.uniform(-180, 180), 2)) for _ in range(150)}
    places |= {(40 + draw.randint(0, 99) / 100, -75 + draw.randint(0, 99) / 100) for _ in range(150)}
    places |= {(90.0, 0.0), (10.0, 179.9), (0.0, 20.0), (0.0, 22.0)}
    airports = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(200)]
    airports += [(40 + draw.random(), -75 + draw.random()) for _ in range(100)]
    airports += [(90.0, 77.0), (10.0, -179.9), (0.0, 21.0), (0.0, 20.0), (-90.0, 0.0)]
    points = spark.createDataFrame([(f"a{k}", *p) for k, p in enumerate(airports)], "ident string, lat double, lon double")
    df = spark.createDataFrame(sorted(places), "lat double, lon double")
    got = {r.ident: r for r in airport_climate.nearest_places(points, df).collect()}
    assert len(got) == len(airports)
    for k, airport in enumerate(airports):
        km, lat, lon = min((round(kilometres(airport, p), 6), *p) for p in places)
        row = got[f"a{k}"]
        assert (row.lat, row.lon) == (lat, lon) and math.isclose(row.distance_km, km, abs_tol=1e-4)


def test_a_single_far_place_serves_every_airport(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0), ("b", 1.0, 179.0)], "ident string, lat double, lon double")
    place = spark.createDataFrame([(0.0, 180.0)], "lat double, lon double")
    got = {r.ident: r.distance_km for r in airport_climate.nearest_places(points, place).collect()}
    assert math.isclose(got["a"], math.pi * 6371, rel_tol=1e-6) and math.isclose(got["b"], kilometres((1, 179), (0, 180)))
    assert airport_climate.nearest_places(points, place.limit(0)).count() == 0


def test_unreadable_positions_and_readings_do_not_count(spark):
    rows = [
        ("2000-01-01", "1.0", "40.99N", "74.56W"), ("2001-01-01", "3.0", "40.99N", "74.56W"),
        ("2001-02-01", None, "40.99N", "74.56W"), ("2001-02-01", "5", "north", "74.56W"),
        ("2001-02-01", "5", "91.0N", "74.56W"), ("no date", "5", "10.0S", "20.0E"), ("2001-03-01", "-5", "10.0S", "20.0E"),
    ]
    df = spark.createDataFrame(rows, "dt string, AverageTemperature string, Latitude string, Longitude string")
    got = {tuple(r) for r in airport_climate.place_normals(df).collect()}
    assert got == {(40.99, -74.56, 1, 2.0, 2), (-10.0, 20.0, 3, -5.0, 1)}
