"""Runnable jobs: each takes a SparkSession and the root folder of the raw sources.

``root`` holds ``arrivals``, ``label_lines``, ``demographics``, ``airports``
and ``temperatures`` as ``<name>.parquet``.  Every job reads the whole tables
and returns a lazy DataFrame; jobs that write tables put them under a new
folder inside ``spark.checkpoint.dir`` unless given an output root.

In place of ``root`` the analyses also take a ``Sources`` object, such as
``KeptSources``, which answers them from arrivals that were de-duplicated and
written earlier.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.dates import iso_text, mmddyyyy_date, sas_date, yyyymmdd_date
from portolan.functions.text import US_COVERAGE_ALIASES
from portolan.operators import quality
from portolan.plans import airport_climate as nearest_climate
from portolan.plans import airports, analytics, approx, arrival_store, climate, demography, enriched, forecast, model, models, pipelines
from portolan.plans.context import KeptSources, Sources
from portolan.session import run_folder
from portolan.sources import labels as L
from portolan.sources.storage import replace_table
from portolan.sources.tables import read_parquet, table_path


def _sources(spark: SparkSession, root: str | Sources) -> Sources:
    return root if isinstance(root, Sources) else Sources(spark, root)


# --- lake tables ------------------------------------------------------------


def fact_immigration(spark: SparkSession, root: str) -> DataFrame:
    """One arrival per record id with decoded arrival and departure dates."""
    return _sources(spark, root).fact


def dim_immigrants(spark: SparkSession, root: str) -> DataFrame:
    """Traveller attributes per arrival with a repeatable surrogate id."""
    return _sources(spark, root).dim_immigrants


def dim_flight_details(spark: SparkSession, root: str) -> DataFrame:
    """Flight number and airline per arrival with a repeatable surrogate id."""
    return _sources(spark, root).dim_flight_details


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country code lookup from the label file."""
    return _sources(spark, root).dim_countries


def dim_cities(spark: SparkSession, root: str) -> DataFrame:
    """Port-of-entry lookup from the label file, labels split into city and state."""
    return _sources(spark, root).dim_cities


def city_demography(spark: SparkSession, root: str) -> DataFrame:
    """Distinct population rows per city and race."""
    return _sources(spark, root).city_demography


def city_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct age, household-size and per-race count rows per city."""
    return _sources(spark, root).city_stats


def airports_dim(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions of open US airports."""
    return _sources(spark, root).airports_dim


def airports_stats(spark: SparkSession, root: str) -> DataFrame:
    """Elevation and coordinates of open US airports."""
    return _sources(spark, root).airports_stats


def dim_temperature(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated temperature readings, all source columns."""
    return _sources(spark, root).dim_temperature


def code_label_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every code and label entry of the label file with its section."""
    return _sources(spark, root).label_entries


def arrivals_renamed(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrivals with readable column names by position."""
    return _sources(spark, root).renamed


def arrival_dates_decoded(spark: SparkSession, root: str) -> DataFrame:
    """The four date fields of every arrival record decoded; repeats kept."""
    raw = _sources(spark, root).arrivals
    arrival = sas_date("arrdate")
    return raw.select(
        F.col("cicid").alias("cic_id"),
        arrival.alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
        yyyymmdd_date("dtadfile").alias("date_logged"),
        mmddyyyy_date("dtaddto").alias("max_stay_date"),
        iso_text(arrival).alias("arrival_text"),
    )


# --- arrival analyses -------------------------------------------------------


def arrivals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per year, month and country of residence; unknown countries as NULL."""
    src = _sources(spark, root)
    return analytics.arrivals_by_country(src.survivors, src.country_codes)


def arrivals_by_country_sql(spark: SparkSession, root: str) -> DataFrame:
    """The country count as SQL with inner joins; unknown countries drop out."""
    src = _sources(spark, root)
    immigrants = src.survivors.select(*model.IMMIGRANT_COLUMNS)  # no ids: the statement uses none
    return analytics.arrivals_by_country_sql(spark, src.fact, immigrants, src.dim_countries)


def arrivals_by_country_preview(spark: SparkSession, root: str) -> DataFrame:
    """First 20 groups of the country count in a fixed order."""
    return analytics.arrivals_by_country_preview(arrivals_by_country(spark, root))


def arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per month and year."""
    return analytics.arrivals_by_month(_sources(spark, root).fact)


def arrivals_by_birth_and_residence(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per country of citizenship and of residence."""
    src = _sources(spark, root)
    return analytics.arrivals_by_birth_and_residence(src.survivors, src.country_codes)


def arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per year, month and port with the port's city and state."""
    src = _sources(spark, root)
    return analytics.arrivals_by_port(src.survivors, src.dim_cities)


def arrivals_by_visa_and_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per year, month, visa category and travel mode."""
    src = _sources(spark, root)
    return analytics.arrivals_by_visa_and_mode(
        src.survivors,
        src.numeric_section(L.VISA_SECTION, "visa_category"),
        src.numeric_section(L.MODE_SECTION, "travel_mode"),
    )


def top_airlines_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten airlines with most arrivals in each delivery month."""
    return analytics.top_airlines_by_month(_sources(spark, root).survivors)


def arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per calendar day of arrival."""
    return analytics.arrivals_by_day(_sources(spark, root).fact)


def stay_length_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest stay per country of residence."""
    src = _sources(spark, root)
    return analytics.stay_length_by_country(src.arrival_facts, src.country_codes)


def overstays(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals who stayed past their admitted-until date."""
    return analytics.overstays(_sources(spark, root).arrival_facts)


def departure_before_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records whose departure precedes their arrival."""
    return analytics.departure_before_arrival(_sources(spark, root).fact)


def arrivals_by_gender_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per gender and ten-year age band."""
    return analytics.arrivals_by_gender_age_band(_sources(spark, root).survivors)


def repeated_arrival_versions(spark: SparkSession, root: str) -> DataFrame:
    """Record ids on several rows: exact copies versus differing versions."""
    return analytics.repeated_arrival_versions(_sources(spark, root).arrivals)


def flight_passenger_counts(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per airline, flight number and arrival day."""
    return analytics.flight_passenger_counts(_sources(spark, root).arrival_facts)


def unknown_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Citizenship and residence codes missing from the country lookup."""
    src = _sources(spark, root)
    return analytics.unknown_country_codes(src.survivors, src.country_codes)


def arrivals_by_state_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per state of address beside the state's population."""
    src = _sources(spark, root)
    return analytics.arrivals_by_state_demographics(
        src.survivors, demography.city_totals(src.demographics)
    )


# --- demographics -----------------------------------------------------------


def demography_by_state(spark: SparkSession, root: str) -> DataFrame:
    """State totals of city population, each city counted once."""
    return demography.demography_by_state(demography.city_totals(_sources(spark, root).demographics))


def race_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Population per race and state."""
    return demography.race_counts_by_state(_sources(spark, root).demographics)


def foreign_born_share(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-born share of each city's population."""
    return demography.foreign_born_share(demography.city_totals(_sources(spark, root).demographics))


# --- temperatures -----------------------------------------------------------


def country_temperature_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per country and month."""
    return climate.country_temperature_monthly(_sources(spark, root).dim_temperature)


def city_temperature_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city and decade."""
    return climate.city_temperature_by_decade(_sources(spark, root).dim_temperature)


def temperature_missing_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings without a temperature, per country."""
    return climate.temperature_missing_readings(_sources(spark, root).dim_temperature)


def temperature_country_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lower-cased country spellings with counts and alias flags."""
    return climate.temperature_country_spellings(_sources(spark, root).temperatures, US_COVERAGE_ALIASES)


def temperature_for_port_cities(spark: SparkSession, root: str) -> DataFrame:
    """Monthly climate normals of domestic port cities."""
    src = _sources(spark, root)
    return climate.temperature_for_port_cities(src.dim_temperature, src.dim_cities)


def arrivals_with_origin_climate(spark: SparkSession, root: str) -> DataFrame:
    """Known-country arrivals beside the origin's usual temperature that month."""
    src = _sources(spark, root)
    by_country = analytics.arrivals_by_country(src.survivors, src.country_codes)
    return climate.arrivals_with_origin_climate(by_country, src.dim_temperature)


# --- checks -----------------------------------------------------------------


def arrival_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of the record id in raw arrivals and in the fact table."""
    src = _sources(spark, root)
    return quality.key_report(src.arrivals, "cicid", "raw").unionByName(
        quality.key_report(src.fact, "cic_id", "fact")
    )


def airport_ident_check(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of airport ident in the raw list and among kept airports."""
    src = _sources(spark, root)
    return quality.key_report(src.airports, "ident", "raw").unionByName(
        quality.key_report(src.open_us_airports.distinct(), "ident", "filtered")
    )


def us_temperature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether the de-duplicated readings hold United States rows."""
    return quality.coverage_report(_sources(spark, root).dim_temperature, "Country", US_COVERAGE_ALIASES)


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows of every declared key relation of the lake.

    The per-arrival dimensions are the survivor rows without their ids
    (which no relation uses), so the check needs one de-duplication.
    """
    src = _sources(spark, root)
    return quality.lake_key_relations(
        fact=src.fact,
        immigrants=src.survivors.select(*model.IMMIGRANT_COLUMNS),
        flights=src.survivors.select(*model.FLIGHT_COLUMNS),
        country_codes=src.country_codes,
        cities=src.dim_cities,
        arrivals=src.arrivals,
    )


# --- airports -----------------------------------------------------------------


def us_airports_by_region_type(spark: SparkSession, root: str) -> DataFrame:
    """Open US airports per region and type."""
    return airports.us_airports_by_region_type(_sources(spark, root).open_us_airports)


def airport_elevation_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Elevation range and mean of open US airports per region."""
    return airports.airport_elevation_by_region(_sources(spark, root).open_us_airports)


def airports_for_ports(spark: SparkSession, root: str) -> DataFrame:
    """Open US airports in the city and state of each domestic port."""
    src = _sources(spark, root)
    return airports.airports_for_ports(src.open_us_airports, src.dim_cities)


def airport_clusters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Open US airports grouped into ``k`` geographic clusters."""
    return airports.airport_clusters(airports.airport_points(_sources(spark, root).airports_stats), k)


def airport_climate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly climate of open US airports, from the nearest place with temperature readings."""
    src = _sources(spark, root)
    return nearest_climate.airport_climate(airports.airport_points(src.airports_stats), src.dim_temperature)


# --- approximate aggregates ---------------------------------------------------


def approx_distinct_travellers_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct travellers per port of entry."""
    return approx.approx_distinct_travellers_by_port(_sources(spark, root).arrivals)


def approx_age_quantiles_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age quartiles per visa type."""
    return approx.approx_age_quantiles_by_visa(_sources(spark, root).survivors)


def approx_stay_percentiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile stay per country of residence."""
    src = _sources(spark, root)
    return analytics.stay_percentiles_by_country(src.arrival_facts, src.country_codes)


def approx_top_ports(spark: SparkSession, root: str) -> DataFrame:
    """Ports holding at least one percent of arrival records."""
    return approx.approx_top_ports(_sources(spark, root).arrivals)


# --- lake builds and loads ----------------------------------------------------


def build_immigration_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the five arrival and lookup tables into a new folder; return the manifest."""
    return pipelines.build_immigration_tables(spark, _sources(spark, root), run_folder(spark, "lake"))


def build_city_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the two demographics tables into a new folder; return the manifest."""
    return pipelines.build_city_tables(spark, _sources(spark, root), run_folder(spark, "lake"))


def build_airport_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the two airport tables into a new folder; return the manifest."""
    return pipelines.build_airport_tables(spark, _sources(spark, root), run_folder(spark, "lake"))


def build_temperature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the temperature table into a new folder; return the manifest."""
    return pipelines.build_temperature_table(spark, _sources(spark, root), run_folder(spark, "lake"))


def build_lake(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole ten-table lake into a new folder; return the manifest."""
    return pipelines.build_lake(spark, sources=_sources(spark, root), out_root=run_folder(spark, "lake"))


def audit_lake(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake into a new folder, then audit its schemas and row counts."""
    out = run_folder(spark, "lake")
    pipelines.build_lake(spark, sources=_sources(spark, root), out_root=out)
    return pipelines.audit_lake(spark, out)


def lake_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake into a new folder, then compare every column with its contract."""
    out = run_folder(spark, "lake")
    pipelines.build_lake(spark, sources=_sources(spark, root), out_root=out)
    return pipelines.lake_schema_check(spark, out)


def stage_arrival_files(spark: SparkSession, root: str) -> DataFrame:
    """Validate the delivered arrival file and stage it as a Parquet table in a new folder."""
    return pipelines.stage_arrival_files(
        spark, [table_path(root, "arrivals")], run_folder(spark, "staging")
    )


def append_arrival_month(spark: SparkSession, root: str) -> DataFrame:
    """Load the earliest delivery month into a new year/month-partitioned fact table."""
    src = _sources(spark, root)
    months = src.renamed.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    first = months.agg(F.min(F.struct("year", "month")).alias("m")).collect()[0]["m"]
    return pipelines.append_arrival_month(
        spark, src, run_folder(spark, "fact"), first["year"], first["month"]
    )


def upsert_arrival_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Merge all arrival records into a new, empty fact store; latest logged version wins."""
    return arrival_store.upsert_arrival_corrections(
        spark, _sources(spark, root).renamed, run_folder(spark, "fact-store")
    )


def run_scheduled_load(spark: SparkSession, root: str) -> DataFrame:
    """Check all deliveries, merge them into a new arrival store and refresh its dashboard; report each delivery."""
    store = arrival_store.ArrivalStore(spark, run_folder(spark, "arrival-store"))
    return store.load(_sources(spark, root), run_folder(spark, "quarantine"))


def quarantine_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Split arrivals into clean and quarantined tables in a new folder; report the failures."""
    return pipelines.quarantine_arrivals(spark, _sources(spark, root), run_folder(spark, "quarantine"))


# --- models -------------------------------------------------------------------


def no_departure_model(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Score every arrival for having no recorded departure; 20% of ids held out."""
    return models.no_departure_model(_sources(spark, root).arrival_facts, seed)


def visatype_model(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Predict every arrival's visa type; 20% of ids held out."""
    return models.visatype_model(_sources(spark, root).arrival_facts, seed)


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Twelve monthly temperature forecasts after each city series' last reading."""
    return forecast.temperature_forecast(_sources(spark, root).dim_temperature)


# --- further analyses ---------------------------------------------------------


def arrivals_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per country against the same month a year earlier."""
    src = _sources(spark, root)
    return analytics.arrivals_year_over_year(analytics.arrivals_by_country(src.survivors, src.country_codes))


def arrival_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every logged version of each arrival record with the time it was valid."""
    return analytics.arrival_record_history(_sources(spark, root).renamed)


def compare_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Missing, new and moved values of every delivery month's columns, against the month before."""
    return quality.compare_deliveries(_sources(spark, root).arrivals, "i94yr", "i94mon")


def late_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per delivery month by months of delivery delay."""
    return analytics.late_delivery_profile(_sources(spark, root).renamed)


def lake_arrivals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake into a new folder, then count arrivals by country from its tables."""
    out = run_folder(spark, "lake")
    pipelines.build_lake(spark, sources=_sources(spark, root), out_root=out)
    return analytics.arrivals_by_country_from_lake(
        spark.read.parquet(table_path(out, "fact_immigration")),
        spark.read.parquet(table_path(out, "dim_immigrants")),
        spark.read.parquet(table_path(out, "dim_countries")),
    )


def overstay_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of admitted arrivals who overstayed, per country of residence."""
    src = _sources(spark, root)
    return analytics.overstay_rate_by_country(src.arrival_facts, src.country_codes)


def overstays_by_visa_type(spark: SparkSession, root: str) -> DataFrame:
    """Overstay counts and rates per visa type and month of arrival."""
    return analytics.overstays_by_visa_type(_sources(spark, root).arrival_facts)


def lake_orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each orphan key value of the lake's key relations, with how many rows carry it."""
    src = _sources(spark, root)
    return quality.lake_orphan_keys(
        fact=src.fact,
        immigrants=src.survivors.select(*model.IMMIGRANT_COLUMNS),
        flights=src.survivors.select(*model.FLIGHT_COLUMNS),
        country_codes=src.country_codes,
        cities=src.dim_cities,
        arrivals=src.arrivals,
    )


def visitors_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors were in the country on each day, per state of address."""
    return analytics.visitors_present_by_day(_sources(spark, root).arrival_facts)


def return_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every traveller's visits in order, with the time spent away between them."""
    return analytics.return_visits(_sources(spark, root).arrival_facts)


def arrivals_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Write every arrival with its country and its port city's people, airports and climate into a new folder."""
    return enriched.arrivals_enriched(spark, _sources(spark, root), run_folder(spark, "arrivals-enriched"))


def arrivals_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per country for the last three known months and the next three."""
    return forecast.arrivals_forecast(arrivals_by_country(spark, root))


def load_arrival_months(spark: SparkSession, root: str) -> DataFrame:
    """Load all delivery months into a new year/month-partitioned fact table; report each month."""
    return pipelines.load_arrival_months(spark, _sources(spark, root), run_folder(spark, "fact"))


def profile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and repeated values of every column of the five source tables."""
    names = ["arrivals", "label_lines", "demographics", "airports", "temperatures"]
    profiles = [quality.column_profile(read_parquet(spark, table_path(root, n)), n) for n in names]
    return reduce(DataFrame.unionByName, profiles)


LAKE_ANALYSES = (
    arrivals_by_country, arrivals_by_month, arrivals_by_day, arrivals_by_port, arrivals_by_birth_and_residence,
    arrivals_by_visa_and_mode, arrivals_by_gender_age_band, arrivals_by_state_demographics,
    arrivals_with_origin_climate, arrivals_enriched, top_airlines_by_month, flight_passenger_counts,
    stay_length_by_country, overstays, departure_before_arrival, return_visits, visitors_present_by_day,
    unknown_country_codes,
)
ANALYSES_AT_A_TIME = 4


def lake_analysis(spark: SparkSession, kept: KeptSources, out_root: str, analyses: list[str] | None = None) -> DataFrame:
    """Answer analyses from kept arrival records and write each result under ``out_root``; report their rows.

    ``analyses`` are names among ``LAKE_ANALYSES``, by default all.  Raw
    arrivals are not read.  An unknown name fails before anything is written.
    A few analyses run at the same time, so that the last tasks of one leave no
    cores idle.
    """
    known = {f.__name__: f for f in LAKE_ANALYSES}
    names = list(known) if analyses is None else analyses
    if unknown := [n for n in names if n not in known]:
        raise ValueError(f"no such analyses: {unknown}")

    def answer(name: str) -> None:
        replace_table(known[name](spark, kept), table_path(out_root, name))

    with ThreadPoolExecutor(ANALYSES_AT_A_TIME) as pool:
        list(pool.map(inheritable_thread_target(spark)(answer), names))
    counts = [(n, spark.read.parquet(table_path(out_root, n)).count()) for n in names]
    return spark.createDataFrame(counts, "analysis string, n_rows bigint")
