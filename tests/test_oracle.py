"""Every job with an exact answer against its DuckDB statement, on sf0.01 and on the odd tables."""

import pytest

from compare import diff_rows, duckdb_over
from portolan import jobs
from portolan.plans import duckdb_sql as sql

CASES = {
    "fact_immigration": sql.FACT_IMMIGRATION,
    "dim_immigrants": sql.DIM_IMMIGRANTS,
    "dim_flight_details": sql.DIM_FLIGHT_DETAILS,
    "dim_countries": sql.DIM_COUNTRIES,
    "dim_cities": sql.DIM_CITIES,
    "city_demography": sql.CITY_DEMOGRAPHY,
    "city_stats": sql.CITY_STATS,
    "airports_dim": sql.AIRPORTS_DIM,
    "airports_stats": sql.AIRPORTS_STATS,
    "dim_temperature": sql.DIM_TEMPERATURE,
    "code_label_entries": sql.CODE_LABEL_ENTRIES,
    "arrivals_renamed": sql.ARRIVALS_RENAMED,
    "arrival_dates_decoded": sql.ARRIVAL_DATES_DECODED,
    "arrivals_by_country": sql.ARRIVALS_BY_COUNTRY,
    "arrivals_by_country_sql": sql.ARRIVALS_BY_COUNTRY_SQL,
    "arrivals_by_country_preview": sql.ARRIVALS_BY_COUNTRY_PREVIEW,
    "arrivals_by_month": sql.ARRIVALS_BY_MONTH,
    "arrivals_by_birth_and_residence": sql.ARRIVALS_BY_BIRTH_AND_RESIDENCE,
    "arrivals_by_port": sql.ARRIVALS_BY_PORT,
    "arrivals_by_visa_and_mode": sql.ARRIVALS_BY_VISA_AND_MODE,
    "top_airlines_by_month": sql.TOP_AIRLINES_BY_MONTH,
    "arrivals_by_day": sql.ARRIVALS_BY_DAY,
    "stay_length_by_country": sql.STAY_LENGTH_BY_COUNTRY,
    "overstays": sql.OVERSTAYS,
    "departure_before_arrival": sql.DEPARTURE_BEFORE_ARRIVAL,
    "arrivals_by_gender_age_band": sql.ARRIVALS_BY_GENDER_AGE_BAND,
    "repeated_arrival_versions": sql.REPEATED_ARRIVAL_VERSIONS,
    "flight_passenger_counts": sql.FLIGHT_PASSENGER_COUNTS,
    "unknown_country_codes": sql.UNKNOWN_COUNTRY_CODES,
    "arrivals_by_state_demographics": sql.ARRIVALS_BY_STATE_DEMOGRAPHICS,
    "demography_by_state": sql.DEMOGRAPHY_BY_STATE,
    "race_counts_by_state": sql.RACE_COUNTS_BY_STATE,
    "foreign_born_share": sql.FOREIGN_BORN_SHARE,
    "country_temperature_monthly": sql.COUNTRY_TEMPERATURE_MONTHLY,
    "city_temperature_by_decade": sql.CITY_TEMPERATURE_BY_DECADE,
    "temperature_missing_readings": sql.TEMPERATURE_MISSING_READINGS,
    "temperature_country_spellings": sql.TEMPERATURE_COUNTRY_SPELLINGS,
    "temperature_for_port_cities": sql.TEMPERATURE_FOR_PORT_CITIES,
    "arrivals_with_origin_climate": sql.ARRIVALS_WITH_ORIGIN_CLIMATE,
    "arrival_key_check": sql.ARRIVAL_KEY_CHECK,
    "airport_ident_check": sql.AIRPORT_IDENT_CHECK,
    "us_temperature_coverage": sql.US_TEMPERATURE_COVERAGE,
    "foreign_key_check": sql.FOREIGN_KEY_CHECK,
    "us_airports_by_region_type": sql.US_AIRPORTS_BY_REGION_TYPE,
    "airport_elevation_by_region": sql.AIRPORT_ELEVATION_BY_REGION,
    "airports_for_ports": sql.AIRPORTS_FOR_PORTS,
    "airport_climate": sql.AIRPORT_CLIMATE,
    "approx_top_ports": sql.APPROX_TOP_PORTS,
    "build_immigration_tables": sql.BUILD_IMMIGRATION_TABLES,
    "build_city_tables": sql.BUILD_CITY_TABLES,
    "build_airport_tables": sql.BUILD_AIRPORT_TABLES,
    "build_temperature_table": sql.BUILD_TEMPERATURE_TABLE,
    "build_lake": sql.BUILD_LAKE,
    "audit_lake": sql.AUDIT_LAKE,
    "stage_arrival_files": sql.STAGE_ARRIVAL_FILES,
    "append_arrival_month": sql.APPEND_ARRIVAL_MONTH,
    "upsert_arrival_corrections": sql.UPSERT_ARRIVAL_CORRECTIONS,
    "quarantine_arrivals": sql.QUARANTINE_ARRIVALS,
    "lake_schema_check": sql.LAKE_SCHEMA_CHECK,
    "arrivals_year_over_year": sql.ARRIVALS_YEAR_OVER_YEAR,
    "late_delivery_profile": sql.LATE_DELIVERY_PROFILE,
    "lake_arrivals_by_country": sql.ARRIVALS_BY_COUNTRY,
    "overstay_rate_by_country": sql.OVERSTAY_RATE_BY_COUNTRY,
    "overstays_by_visa_type": sql.OVERSTAYS_BY_VISA_TYPE,
    "lake_orphan_rows": sql.LAKE_ORPHAN_ROWS,
    "arrival_record_history": sql.ARRIVAL_RECORD_HISTORY,
    "compare_deliveries": sql.COMPARE_DELIVERIES,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, tables, name):
    root, con = tables
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    want = con.execute(CASES[name]).fetchall()
    assert diff_rows(got, want) == []
