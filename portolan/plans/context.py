"""Lazily derived tables of one source root, shared by the jobs.

``Sources(spark, root)`` reads the raw tables under ``root`` and exposes the
lake tables and lookups derived from them.  Each attribute is a lazy
DataFrame built once per ``Sources`` object; nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from portolan import schemas
from portolan.functions.dates import sas_date
from portolan.plans import model
from portolan.operators.keys import number_in_ranges
from portolan.session import run_folder
from portolan.sources import delivered, tables
from portolan.sources import labels as L


class Sources:
    """Raw sources under one root and the tables derived from them."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int | None = None):
        self.spark = spark
        self.root = root
        self.n_buckets = n_buckets

    # raw inputs
    @cached_property
    def arrivals_file(self) -> DataFrame:
        """Staged arrival records exactly as stored, every column in stored order."""
        return tables.read_parquet(self.spark, tables.table_path(self.root, "arrivals"))

    @cached_property
    def arrivals(self) -> DataFrame:
        """Arrival records restricted to the 28 delivered columns, selected by name."""
        return tables.arrivals(self.spark, self.root)

    @cached_property
    def label_lines(self) -> DataFrame:
        return tables.label_lines(self.spark, self.root)

    @cached_property
    def demographics(self) -> DataFrame:
        return tables.demographics(self.spark, self.root)

    @cached_property
    def airports(self) -> DataFrame:
        return tables.airports(self.spark, self.root)

    @cached_property
    def temperatures(self) -> DataFrame:
        return tables.temperatures(self.spark, self.root)

    def check_columns(self) -> None:
        """Open every source, so that one without its columns fails before any work."""
        for name in ("renamed", "label_lines", "demographics", "airports", "temperatures"):
            getattr(self, name)

    # arrivals
    @cached_property
    def renamed(self) -> DataFrame:
        """Stored arrivals renamed by position; any column count but 28 fails."""
        return model.arrivals_renamed(self.arrivals_file)

    @cached_property
    def survivors(self) -> DataFrame:
        return model.arrival_survivors(self.renamed)

    @cached_property
    def record_ids(self) -> DataFrame:
        """Every record id, perhaps repeated, from the cheapest table that has them all."""
        return self.renamed.select("cic_id")

    def numbered_arrivals(self, tables: list[str]) -> DataFrame:
        """What the per-arrival ``tables`` hold of the surviving rows, numbered within ranges of ``cic_id``."""
        columns = dict.fromkeys(c for t in tables for c in model.ARRIVAL_TABLES[t])
        return number_in_ranges(self.arrival_facts.select(*columns), "cic_id", self.record_ids, self.n_buckets)

    @cached_property
    def arrival_facts(self) -> DataFrame:
        """Surviving rows with both day counts decoded to dates; all other columns as given."""
        return self.survivors.withColumns(
            {
                "arrival_date": sas_date("arrival_date"),
                "departure_date": sas_date("departure_date"),
            }
        )

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_immigration(self.survivors)

    @cached_property
    def dim_immigrants(self) -> DataFrame:
        return model.dim_immigrants(self.survivors, self.n_buckets, self.record_ids)

    @cached_property
    def dim_flight_details(self) -> DataFrame:
        return model.dim_flight_details(self.survivors, self.n_buckets, self.record_ids)

    # code lists
    @cached_property
    def label_entries(self) -> DataFrame:
        """Every code and label of the label file, parsed once however many lookups use them."""
        path = run_folder(self.spark, "label-entries")
        parsed = L.entries(self.label_lines)
        parsed.coalesce(1).write.parquet(path)
        return self.spark.read.schema(parsed.schema).parquet(path)

    @cached_property
    def dim_countries(self) -> DataFrame:
        return model.dim_countries(self.label_entries)

    @cached_property
    def dim_cities(self) -> DataFrame:
        return model.dim_cities(self.label_entries)

    @cached_property
    def country_codes(self) -> DataFrame:
        """``(code_num, country)``: countries keyed by their code read as a number."""
        return L.numeric_lookup(self.dim_countries, "country")

    def numeric_section(self, section: str, label: str) -> DataFrame:
        """``(code_num, <label>)`` for any section, codes read as numbers."""
        lookup = L.section_lookup(self.label_entries, section)
        return L.numeric_lookup(lookup.withColumnRenamed("label", label), label)

    # other sources
    @cached_property
    def city_demography(self) -> DataFrame:
        return model.city_demography(self.demographics)

    @cached_property
    def city_stats(self) -> DataFrame:
        return model.city_stats(self.demographics)

    @cached_property
    def open_us_airports(self) -> DataFrame:
        return model.open_us_airports(self.airports)

    @cached_property
    def airports_dim(self) -> DataFrame:
        return model.airports_dim(self.airports)

    @cached_property
    def airports_stats(self) -> DataFrame:
        return model.airports_stats(self.airports)

    @cached_property
    def dim_temperature(self) -> DataFrame:
        return model.dim_temperature(self.temperatures)

    def lake_tables(self) -> dict[str, DataFrame]:
        """The ten lake tables in build order."""
        return {
            "fact_immigration": self.fact,
            "dim_immigrants": self.dim_immigrants,
            "dim_flight_details": self.dim_flight_details,
            "dim_countries": self.dim_countries,
            "dim_cities": self.dim_cities,
            "city_demography": self.city_demography,
            "city_stats": self.city_stats,
            "airports_dim": self.airports_dim,
            "airports_stats": self.airports_stats,
            "dim_temperature": self.dim_temperature,
        }


class KeptSources(Sources):
    """Sources with the de-duplicated arrivals that ``pipelines.keep_arrival_records`` wrote at ``records``.

    Analyses of arrivals then read that table: they open no raw arrivals and
    need no shuffle to find the surviving rows.
    """

    def __init__(self, spark: SparkSession, root: str, records: str, n_buckets: int | None = None):
        super().__init__(spark, root, n_buckets)
        self.records = records

    @cached_property
    def survivors(self) -> DataFrame:
        return tables.require_columns(
            tables.read_parquet(self.spark, self.records), schemas.ARRIVAL_NAMES, "arrival records"
        )

    @cached_property
    def record_ids(self) -> DataFrame:
        return self.survivors.select("cic_id")


class DeliveredSources(Sources):
    """Sources in the formats they are delivered in, each at a path of its own.

    ``arrivals`` are Parquet files, ``labels`` is the code-label text file and
    the others are CSV exports.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        arrivals: str,
        labels: str,
        demographics: str,
        airports: str,
        temperatures: str,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, arrivals, n_buckets)
        self.paths = {
            "labels": labels, "demographics": demographics, "airports": airports, "temperatures": temperatures,
        }

    @cached_property
    def arrivals_file(self) -> DataFrame:
        return tables.read_parquet(self.spark, self.root)

    @cached_property
    def arrivals(self) -> DataFrame:
        return tables.require_columns(self.arrivals_file, [n for n, _ in schemas.RAW_ARRIVAL_COLUMNS], "arrivals")

    @cached_property
    def label_lines(self) -> DataFrame:
        return delivered.label_lines(self.spark, self.paths["labels"])

    @cached_property
    def demographics(self) -> DataFrame:
        return delivered.demographics(self.spark, self.paths["demographics"])

    @cached_property
    def airports(self) -> DataFrame:
        return delivered.airports(self.spark, self.paths["airports"])

    @cached_property
    def temperatures(self) -> DataFrame:
        return delivered.temperatures(self.spark, self.paths["temperatures"])
