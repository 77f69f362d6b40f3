"""Column lists and table contracts of the arrivals lake.

A contract is an ordered list of ``(name, simple type name)``; nullability is
never part of it.  Every builder in :mod:`portolan.plans.model` produces
exactly its contract, and the audit jobs compare written tables with it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Simple type names as Spark prints them, mapped to their types.
_TYPES: dict[str, DataType] = {
    "double": DoubleType(), "string": StringType(), "bigint": LongType(),
    "int": IntegerType(), "date": DateType(),
}

# Raw arrival record columns as delivered, in file order, with their types.
RAW_ARRIVAL_COLUMNS: list[tuple[str, str]] = [
    ("cicid", "double"), ("i94yr", "double"), ("i94mon", "double"),
    ("i94cit", "double"), ("i94res", "double"), ("i94port", "string"),
    ("arrdate", "double"), ("i94mode", "double"), ("i94addr", "string"),
    ("depdate", "double"), ("i94bir", "double"), ("i94visa", "double"),
    ("count", "double"), ("dtadfile", "string"), ("visapost", "string"),
    ("occup", "string"), ("entdepa", "string"), ("entdepd", "string"),
    ("entdepu", "string"), ("matflag", "string"), ("biryear", "double"),
    ("dtaddto", "string"), ("gender", "string"), ("insnum", "string"),
    ("airline", "string"), ("admnnum", "double"), ("fltno", "string"),
    ("visatype", "string"),
]

# Readable names given to the 28 arrival columns, by position.
ARRIVAL_NAMES: list[str] = [
    "cic_id", "year", "month", "cit", "res", "port", "arrival_date", "mode",
    "address", "departure_date", "age", "visa", "count", "date_logged",
    "dept_visa_issuance", "occupation", "arrival_flag", "departure_flag",
    "update_flag", "match_flag", "birth_year", "max_stay_date", "gender",
    "INS_number", "airline", "admission_number", "flight_number", "visatype",
]

DEMOGRAPHIC_COLUMNS = [
    "city_name", "state_name", "median_age", "male_population",
    "female_population", "total_population", "number_of_veterans",
    "foreign_born", "average_household_size", "state_code", "race",
    "race_count",
]

AIRPORT_COLUMNS = [
    "ident", "type", "name", "elevation_ft", "continent", "iso_country",
    "iso_region", "municipality", "gps_code", "iata_code", "local_code",
    "coordinates",
]

TEMPERATURE_COLUMNS = [
    "dt", "AverageTemperature", "AverageTemperatureUncertainty", "City",
    "Country", "Latitude", "Longitude",
]

LABEL_LINE_COLUMNS = ["line_no", "line"]


def _strings(names: list[str]) -> list[tuple[str, str]]:
    return [(n, "string") for n in names]


# Output contracts of the ten lake tables, in column order.
CONTRACTS: dict[str, list[tuple[str, str]]] = {
    "fact_immigration": [
        ("cic_id", "double"), ("year", "double"), ("month", "double"),
        ("arrival_date", "date"), ("departure_date", "date"),
        ("mode", "double"), ("visatype", "string"),
    ],
    "dim_immigrants": [
        ("id", "bigint"), ("cic_id", "double"), ("cit", "double"),
        ("res", "double"), ("visa", "double"), ("age", "double"),
        ("occupation", "string"), ("gender", "string"),
        ("address", "string"), ("INS_number", "string"),
    ],
    "dim_flight_details": [
        ("id", "bigint"), ("cic_id", "double"),
        ("flight_number", "string"), ("airline", "string"),
    ],
    "dim_countries": [("id", "bigint"), ("code", "string"), ("country", "string")],
    "dim_cities": [
        ("id", "bigint"), ("code", "string"), ("city", "string"), ("state", "string"),
    ],
    "city_demography": _strings([
        "city_name", "state_name", "state_code", "male_population",
        "female_population", "foreign_born", "number_of_veterans", "race",
    ]),
    "city_stats": _strings([
        "city_name", "state_code", "median_age", "average_household_size",
        "race_count",
    ]),
    "airports_dim": _strings([
        "ident", "type", "name", "continent", "gps_code", "iata_code",
        "local_code", "iso_country",
    ]),
    "airports_stats": _strings(["ident", "elevation_ft", "coordinates"]),
    "dim_temperature": _strings(TEMPERATURE_COLUMNS),
}

# Build order of the lake; also the order of every manifest.
LAKE_TABLES: list[str] = list(CONTRACTS)

# Tables whose audit only asks for a string Country column; other columns pass through.
PASS_THROUGH_TABLES = {"dim_temperature": [("Country", "string")]}


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    """A nullable StructType for an ordered ``(name, type)`` list."""
    return StructType(
        [StructField(n, _TYPES[t], True) for n, t in columns]
    )


RAW_ARRIVAL_SCHEMA = struct_of(RAW_ARRIVAL_COLUMNS)
