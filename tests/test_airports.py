import math

from conftest import rows
from portolan import schemas
from portolan.plans import airports, model

COLS = schemas.AIRPORT_COLUMNS


def airport(ident, type_="small_airport", country="US", name="A", municipality="Town", region="US-AK",
            coordinates="-74.9, 40.0", elevation="10"):
    values = dict(ident=ident, type=type_, name=name, elevation_ft=elevation, continent="NA",
                  iso_country=country, iso_region=region, municipality=municipality, gps_code=None,
                  iata_code=None, local_code=None, coordinates=coordinates)
    return tuple(values[c] for c in COLS)


def test_filter_keeps_open_us_and_distinct_rows(spark):
    df = spark.createDataFrame(
        [airport("A"), airport("A"), airport("B", "closed"), airport("C", None), airport("D", country="CA"),
         airport("E", country="us"), airport("F", "Closed"), airport("G", name="X"), airport("G", name="Y")],
        ", ".join(f"`{c}` string" for c in COLS))
    got = sorted(r["ident"] for r in model.airports_dim(df).collect())
    assert got == ["A", "F", "G", "G"]
    stats = rows(model.airports_stats(df))
    assert ("A", "10", "-74.9, 40.0") in stats and len(stats) == 3


def test_ports_match_city_and_state_ignoring_case(spark):
    df = spark.createDataFrame(
        [airport("A", municipality=" anchorage ", region="us-ak"), airport("B", municipality="Juneau")],
        ", ".join(f"`{c}` string" for c in COLS))
    cities = spark.createDataFrame([("ANC", "ANCHORAGE", "AK"), ("XXX", "ANCHORAGE", None)],
                                   "code string, city string, state string")
    assert rows(airports.airports_for_ports(model.open_us_airports(df), cities)) == [("ANC", "A", "A", "small_airport")]


def test_clusters_are_a_fixed_point(spark, data_dir):
    from portolan.plans.context import Sources

    points = airports.airport_points(Sources(spark, f"{data_dir}/sf0.01").airports_stats)
    out = airports.airport_clusters(points, k=6).join(points, "ident").collect()
    centres = {(r["cluster"], r["centre_longitude"], r["centre_latitude"]) for r in out}
    assert len({c[0] for c in centres}) <= 6 and len(centres) == len({c[0] for c in centres})
    for cluster, cx, cy in centres:
        members = [r for r in out if r["cluster"] == cluster]
        assert math.isclose(sum(r["lon"] for r in members) / len(members), cx, abs_tol=1e-6)
        assert math.isclose(sum(r["lat"] for r in members) / len(members), cy, abs_tol=1e-6)
    for r in out:
        own = (r["lon"] - r["centre_longitude"]) ** 2 + (r["lat"] - r["centre_latitude"]) ** 2
        assert all(own <= (r["lon"] - cx) ** 2 + (r["lat"] - cy) ** 2 + 1e-6 for _, cx, cy in centres)


def test_elevations_beyond_an_integer_are_skipped(spark):
    rows = [("a", "US-AK", "12"), ("b", "US-AK", "99999999999"), ("c", "US-AK", None)]
    df = spark.createDataFrame(rows, "ident string, iso_region string, elevation_ft string")
    assert [tuple(r) for r in airports.airport_elevation_by_region(df).collect()] == [("US-AK", 1, 12, 12, 12.0)]
