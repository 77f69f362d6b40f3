"""Jobs that write the lake: staging, the four table builds, audits and incremental loads.

Every build takes the raw sources and an output root, writes each table as
``<root>/<name>.parquet`` and returns a manifest ``(table, n_rows)`` whose
counts are read back from the written files.  One save mode governs a run:
``errorifexists`` (the default) checks every target before the first write
and fails if any exists; ``overwrite`` replaces them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portolan import schemas
from portolan.functions.dates import sas_date
from portolan.functions.text import US_COVERAGE_ALIASES
from portolan.operators import quality
from portolan.operators.joins import small_side
from portolan.operators.keys import add_range_starts
from portolan.plans import model
from portolan.plans.context import Sources
from portolan.session import run_folder
from portolan.sources import storage
from portolan.sources.csv import read_typed_csv
from portolan.sources.sas import read_sas_files
from portolan.sources.tables import table_path
from portolan.sources.versions import Version, Versions

log = logging.getLogger(__name__)

SAVE_MODES = ("errorifexists", "overwrite")

IMMIGRATION_TABLES = ["fact_immigration", "dim_immigrants", "dim_flight_details", "dim_countries", "dim_cities"]
CITY_TABLES = ["city_demography", "city_stats"]
AIRPORT_TABLES = ["airports_dim", "airports_stats"]
TEMPERATURE_TABLES = ["dim_temperature"]
GROUPS = {
    "immigration": IMMIGRATION_TABLES,
    "city": CITY_TABLES,
    "airport": AIRPORT_TABLES,
    "temperature": TEMPERATURE_TABLES,
}


class TargetExistsError(FileExistsError):
    """A target table exists and the save mode forbids replacing it."""


class SchemaMismatchError(ValueError):
    """A table or input does not have its contract schema."""


class KeyCheckError(ValueError):
    """A key that must be unique is not."""


class EmptyInputError(ValueError):
    """A load found no rows to load."""



def _check_mode(mode: str) -> None:
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, got {mode!r}")


def check_targets(spark: SparkSession, out_root: str, names: list[str], mode: str) -> None:
    """In ``errorifexists`` mode, fail before writing when any target table exists."""
    _check_mode(mode)
    if mode == "errorifexists":
        present = [n for n in names if storage.exists(spark, table_path(out_root, n))]
        if present:
            raise TargetExistsError(f"tables already exist under {out_root}: {present}")


def manifest(spark: SparkSession, out_root: str, names: list[str]) -> DataFrame:
    """``(table, n_rows)`` counted from the written tables (Parquet footers, no full scan)."""
    parts = [
        spark.read.parquet(table_path(out_root, n)).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(n).alias("table"), "n_rows")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, mode: str) -> DataFrame:
    """Write each table under ``out_root`` and return their manifest."""
    for name, df in tables.items():
        if mode == "overwrite":
            storage.replace_table(df, table_path(out_root, name))
        else:
            df.write.mode(mode).option("compression", storage.COMPRESSION).parquet(table_path(out_root, name))
    return manifest(spark, out_root, list(tables))


# --- table groups -------------------------------------------------------------


def immigration_tables(spark: SparkSession, src: Sources, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The arrival fact, both per-arrival dimensions and both lookups, after the key checks.

    What the tables hold of the de-duplicated arrivals is numbered and written
    into the shared folder once, and they are projected from that copy.  The
    uniqueness of ``cic_id`` in raw arrivals is only reported; in the copy,
    and so in the fact, it must hold.
    """
    names = names or IMMIGRATION_TABLES
    quality.warn_unless_passed(quality.key_report(src.renamed, "cic_id", "raw"), "raw arrival key check")
    out: dict[str, DataFrame] = {}
    if arrival_tables := [n for n in names if n in model.ARRIVAL_TABLES]:
        path = run_folder(spark, "arrival-records")
        src.numbered_arrivals(arrival_tables).write.option("compression", storage.COMPRESSION).parquet(path)
        records = spark.read.parquet(path)
        if n_repeated := records.where("_repeated").count():
            raise KeyCheckError(f"cic_id is not unique in fact_immigration: {n_repeated} rows repeat one")
        with_ids = add_range_starts(records, records)
        for n in arrival_tables:
            columns = model.ARRIVAL_TABLES[n]
            out[n] = records.select(*columns) if n == "fact_immigration" else with_ids.select("id", *columns)
    if "dim_countries" in names:
        out["dim_countries"] = src.dim_countries
    if "dim_cities" in names:
        out["dim_cities"] = src.dim_cities
    return {n: out[n] for n in IMMIGRATION_TABLES if n in out}


def city_tables(spark: SparkSession, src: Sources, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Demography and city statistics; the source's required columns are checked by name."""
    names = names or CITY_TABLES
    built = {"city_demography": src.city_demography, "city_stats": src.city_stats}
    return {n: built[n] for n in CITY_TABLES if n in names}


def airport_tables(spark: SparkSession, src: Sources, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Airport description and statistics, after reporting ident uniqueness among kept rows."""
    names = names or AIRPORT_TABLES
    quality.warn_unless_passed(
        quality.key_report(src.open_us_airports.distinct(), "ident", "filtered"), "airport ident check"
    )
    built = {"airports_dim": src.airports_dim, "airports_stats": src.airports_stats}
    return {n: built[n] for n in AIRPORT_TABLES if n in names}


def temperature_tables(spark: SparkSession, src: Sources, names: list[str] | None = None) -> dict[str, DataFrame]:
    """De-duplicated temperatures, after reporting United States coverage (a warning only)."""
    quality.warn_unless_passed(
        quality.coverage_report(src.dim_temperature, "Country", US_COVERAGE_ALIASES),
        "United States temperature coverage",
    )
    return {"dim_temperature": src.dim_temperature}


_GROUP_BUILDERS = {
    "immigration": immigration_tables,
    "city": city_tables,
    "airport": airport_tables,
    "temperature": temperature_tables,
}


def _build_group(spark, src, group, out_root, mode) -> DataFrame:
    check_targets(spark, out_root, GROUPS[group], mode)
    return write_tables(spark, _GROUP_BUILDERS[group](spark, src), out_root, mode)


def build_immigration_tables(spark: SparkSession, src: Sources, out_root: str, mode: str = "errorifexists") -> DataFrame:
    """Write the fact, immigrant, flight, country and port tables; return their manifest."""
    return _build_group(spark, src, "immigration", out_root, mode)


def build_city_tables(spark: SparkSession, src: Sources, out_root: str, mode: str = "errorifexists") -> DataFrame:
    """Write the demography and city-statistics tables; return their manifest."""
    return _build_group(spark, src, "city", out_root, mode)


def build_airport_tables(spark: SparkSession, src: Sources, out_root: str, mode: str = "errorifexists") -> DataFrame:
    """Write the airport description and statistics tables; return their manifest."""
    return _build_group(spark, src, "airport", out_root, mode)


def build_temperature_table(spark: SparkSession, src: Sources, out_root: str, mode: str = "errorifexists") -> DataFrame:
    """Write the temperature table; return its manifest."""
    return _build_group(spark, src, "temperature", out_root, mode)


def build_lake(spark: SparkSession, *, sources: Sources, out_root: str, mode: str = "errorifexists") -> DataFrame:
    """Build all ten tables with one save mode; targets and source columns are checked before the first write.

    The four groups of tables are built at the same time, each in a scheduler
    pool of its own, so the small ones fill cores that arrivals leave free.
    """
    sources.check_columns()
    check_targets(spark, out_root, schemas.LAKE_TABLES, mode)

    def build(group: str) -> DataFrame:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", group)
        return _build_group(spark, sources, group, out_root, mode)

    with ThreadPoolExecutor(len(GROUPS)) as pool:
        parts = [pool.submit(inheritable_thread_target(spark)(build), group) for group in GROUPS]
    return reduce(DataFrame.unionByName, [p.result() for p in parts])


def publish_lake(spark: SparkSession, sources: Sources, root: str | Versions, keep: int = 2) -> Version:
    """Build all ten tables as a new version of the lake at ``root``, to which readers switch at once.

    Until every table is written readers see the version before, and a build
    that fails leaves it in place.  The newest ``keep`` versions stay.
    """
    versions = root if isinstance(root, Versions) else Versions(spark, root)
    before, folder = versions.current(), versions.new_folder()
    built = build_lake(spark, sources=sources, out_root=versions.path(folder)).collect()  # one row per table
    published = versions.publish({"lake": folder, "rows": {r["table"]: r["n_rows"] for r in built}}, before)
    for left in versions.retire(keep, lambda state: {state["lake"]}):
        log.info("no longer used, and of an earlier run: %s", left)
    return published


def published_lake(spark: SparkSession, root: str) -> str:
    """The folder of the newest version of the lake at ``root``, which holds its ten tables."""
    versions = Versions(spark, root)
    current = versions.current()
    if current is None:
        raise EmptyInputError(f"no lake has been published at {root}")
    return versions.path(current.state["lake"])


def published_versions(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """``version, table, is_current, n_rows`` of the newest ``keep`` versions of the lake at ``root``."""
    newest = Versions(spark, root).newest(keep)
    rows = [(v.number, t, v is newest[-1], n) for v in newest for t, n in v.state["rows"].items()]
    return spark.createDataFrame(rows, "version int, table string, is_current boolean, n_rows bigint")


def keep_arrival_records(spark: SparkSession, src: Sources, path: str) -> DataFrame:
    """Write the de-duplicated arrivals, all 28 columns, for ``KeptSources`` to read.

    Earlier records at ``path`` are replaced once the new ones are complete.
    """
    storage.replace_table(src.survivors, path)
    return spark.read.parquet(path)


# --- audits -------------------------------------------------------------------


def _schema_pairs(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _read_schemas(spark: SparkSession, path: str) -> dict[str, StructType]:
    """The different schemas among the files of the table at ``path``, each under a file that has it; none if there is no table.

    A file per schema is opened by Spark, so a table whose files agree costs
    one look at each footer and one schema.
    """
    files = storage.data_files(spark, path) if storage.exists(spark, path) else []
    return {f: spark.read.parquet(f).schema for f in storage.file_schemas(spark, files).values()}


def _has_contract(table: str, schema: StructType) -> bool:
    """Whether a table's columns are those of its contract, in order; some tables only have columns they must have."""
    if table in schemas.PASS_THROUGH_TABLES:
        return set(schemas.PASS_THROUGH_TABLES[table]) <= set(_schema_pairs(schema))
    return _schema_pairs(schema) == schemas.CONTRACTS[table]


def _folder_table(folder: str) -> str:
    return folder[: -len(".parquet")] if folder.endswith(".parquet") else folder


def audit_lake(spark: SparkSession, lake_root: str, fail_on_mismatch: bool = True) -> DataFrame:
    """``table, schema_ok, n_rows, non_empty`` for every expected table and every other folder.

    The schema of every file is compared with the table's contract
    (``dim_temperature`` only needs a string ``Country``); counts come from
    Parquet footers.  Every row is
    logged first; then a schema mismatch fails the run.
    """
    found = {_folder_table(f): f for f in storage.child_folders(spark, lake_root)}
    rows = []
    for table in schemas.LAKE_TABLES + sorted(set(found) - set(schemas.LAKE_TABLES)):
        path = f"{lake_root.rstrip('/')}/{found.get(table, table + '.parquet')}"
        stored = _read_schemas(spark, path) if table in found else {}
        ok = None
        if table in schemas.LAKE_TABLES:
            wrong = [file for file, schema in stored.items() if not _has_contract(table, schema)]
            ok = bool(stored) and not wrong
            if wrong:
                log.warning("lake audit: %s has files of another schema, such as %s", table, wrong[0])
        rows.append((table, ok, path if stored else None))
    counted = []
    for table, ok, path in rows:
        if path is None:
            counted.append(spark.createDataFrame([(table, ok)], "table string, schema_ok boolean")
                           .select("table", "schema_ok", F.lit(None).cast("bigint").alias("n_rows")))
        else:
            counted.append(
                spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(table).alias("table"), F.lit(ok).cast("boolean").alias("schema_ok"), "n_rows")
            )
    report = reduce(DataFrame.unionByName, counted).withColumn(
        "non_empty", F.coalesce(F.col("n_rows") > 0, F.lit(False))
    )
    result = report.collect()  # one row per table folder
    for r in result:
        log.info("lake audit: %s", r.asDict())
    bad = [r["table"] for r in result if r["schema_ok"] is False]
    if bad and fail_on_mismatch:
        raise SchemaMismatchError(f"tables with a wrong or missing schema: {bad}")
    return spark.createDataFrame(result, "table string, schema_ok boolean, n_rows bigint, non_empty boolean")


def lake_schema_check(spark: SparkSession, lake_root: str) -> DataFrame:
    """Position-by-position comparison of each contracted table with its contract.

    A table with files of several schemas is judged by one that differs from
    the contract.
    """
    actual = {}
    for table in schemas.LAKE_TABLES:
        stored = sorted(_read_schemas(spark, table_path(lake_root, table)).values(), key=lambda s: _has_contract(table, s))
        actual[table] = stored[0] if stored else None
    return quality.contract_report(spark, schemas.CONTRACTS, actual)


def resume_lake_build(spark: SparkSession, *, sources: Sources, out_root: str) -> DataFrame:
    """Finish an interrupted :func:`build_lake`: keep complete tables, rebuild the rest.

    A table is complete when its write committed (Spark's ``_SUCCESS``
    marker) and it reads back with the schema its builder produces.  Only
    missing, partial or mismatched tables are rebuilt, in overwrite mode; on
    a complete lake nothing is written.
    """
    expected = dict(schemas.CONTRACTS)
    expected["dim_temperature"] = _schema_pairs(sources.dim_temperature.schema)
    incomplete = []
    for name in schemas.LAKE_TABLES:
        path = table_path(out_root, name)
        stored = _read_schemas(spark, path) if storage.committed(spark, path) else {}
        if not stored or any(_schema_pairs(schema) != expected[name] for schema in stored.values()):
            incomplete.append(name)
    for group, names in GROUPS.items():
        todo = [n for n in names if n in incomplete]
        if todo:
            log.info("rebuilding %s", todo)
            write_tables(spark, _GROUP_BUILDERS[group](spark, sources, todo), out_root, "overwrite")
    return manifest(spark, out_root, schemas.LAKE_TABLES)


# --- staging and incremental loads ----------------------------------------------


def stage_arrival_files(spark: SparkSession, inputs: list[str], staging_path: str) -> DataFrame:
    """Validate delivered arrival files against the 28-column schema and stage them as one table.

    The stored schema of every single file is checked, so one that lacks a
    column is rejected too, before anything is written.  Staging replaces any
    earlier staging at the path once it is complete.
    """
    files = [f for path in inputs for f in storage.data_files(spark, path)]
    for file in storage.file_schemas(spark, files).values():
        got = _schema_pairs(spark.read.parquet(file).schema)
        if got != schemas.RAW_ARRIVAL_COLUMNS:
            raise SchemaMismatchError(f"{file} does not have the 28-column schema: {got}")
    storage.replace_table(spark.read.schema(schemas.RAW_ARRIVAL_SCHEMA).parquet(*inputs), staging_path)
    return spark.read.parquet(staging_path)


def stage_arrivals_csv(spark: SparkSession, inputs: list[str], staging_path: str) -> DataFrame:
    """Stage arrival records delivered as CSV exports as one table, as typed as that from record files.

    A row index or other columns in front are left out.  A file without one
    of the 28 columns, or with other text in a column of numbers, fails the
    run; an earlier staging then stays as it was.
    """
    files = [f for path in inputs for f in storage.data_files(spark, path)]
    if not files:
        raise EmptyInputError(f"no files at {inputs}")
    storage.replace_table(read_typed_csv(spark, files, schemas.RAW_ARRIVAL_COLUMNS), staging_path)
    return spark.read.parquet(staging_path)


def ingest_sas(
    spark: SparkSession, pattern: str, staging_path: str, sas_format: str = "sas7bdat"
) -> DataFrame:
    """Decode delivered SAS files (one task per file) and stage them as one Parquet table.

    Columns are taken by name into the 28-column arrival schema; a file
    without one of them fails the job before the staging is replaced.
    """
    rows = read_sas_files(spark, pattern, schemas.RAW_ARRIVAL_SCHEMA, sas_format)
    storage.replace_table(rows, staging_path)
    return spark.read.parquet(staging_path)


FACT_SCHEMA = schemas.struct_of(schemas.CONTRACTS["fact_immigration"])


def append_arrival_month(spark: SparkSession, src: Sources, fact_root: str, year: float, month: float) -> DataFrame:
    """Load delivery month (year, month) into a fact table partitioned by year and month.

    Survivors are chosen among that month's rows only.  Dynamic partition
    overwrite replaces exactly partition (year, month), so reloading a month
    is idempotent and other months stay as they are.  A month without rows
    fails before anything is written.
    """
    rows = src.renamed.where((F.col("year") == F.lit(float(year))) & (F.col("month") == F.lit(float(month))))
    if rows.limit(1).count() == 0:
        raise EmptyInputError(f"no arrivals delivered for {year}-{month}")
    fact = model.fact_immigration(model.arrival_survivors(rows))
    (
        fact.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(fact_root)
    )
    return read_fact_month(spark, fact_root, year, month)


def read_fact_month(spark: SparkSession, fact_root: str, year: float, month: float) -> DataFrame:
    """One partition of a year/month-partitioned fact table, in contract column order."""
    stored = spark.read.schema(FACT_SCHEMA).parquet(fact_root)
    part = stored.where((F.col("year") == F.lit(float(year))) & (F.col("month") == F.lit(float(month))))
    return part.select(*FACT_SCHEMA.fieldNames())


def _stored_months(spark: SparkSession, fact_root: str) -> dict[tuple[float, float], int]:
    """Row counts of a fact table by (year, month)."""
    if not storage.exists(spark, fact_root):
        return {}
    counts = spark.read.schema(FACT_SCHEMA).parquet(fact_root).groupBy("year", "month").count()
    return {(r["year"], r["month"]): r["count"] for r in counts.collect()}  # one row per month


def load_arrival_months(
    spark: SparkSession, src: Sources, fact_root: str, again: Iterable[tuple[float, float]] = ()
) -> DataFrame:
    """Load every delivery month that a fact table lacks, and those in ``again``; report all months.

    A month is complete when the table holds as many rows as the month has
    record ids, so one whose load broke off, or that got more records since,
    is loaded anew.  ``n_new_records`` counts ids that no earlier month has.
    """
    per_id = src.renamed.groupBy("year", "month", "cic_id").agg(F.count(F.lit(1)).alias("n"))
    month = F.struct("year", "month")
    is_new = month == F.min(month).over(Window.partitionBy("cic_id"))
    months = (
        per_id.withColumn("is_new", is_new)
        .groupBy("year", "month")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"), F.count_if("is_new").alias("n_new"))
        .orderBy("year", "month")
        .collect()  # one row per month
    )
    stored, named = _stored_months(spark, fact_root), set(again)
    for m in months:
        key = (m["year"], m["month"])
        if key in named or stored.get(key) != m["n_ids"]:
            log.info("loading month %s", key)
            append_arrival_month(spark, src, fact_root, *key)
    stored = _stored_months(spark, fact_root)
    return spark.createDataFrame(
        [(m["year"], m["month"], m["n_rows"], stored[m["year"], m["month"]], m["n_new"]) for m in months],
        "year double, month double, n_rows bigint, n_records bigint, n_new_records bigint",
    )


QUARANTINE_RULES = [
    "bad_arrival_date",
    "departure_before_arrival",
    "unknown_residence",
    "unknown_citizenship",
    "unknown_port",
]


def _known(df: DataFrame, key, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    side = small_side(keys.select(F.col(key_col).alias(f"_{flag}_k")).distinct())
    joined = df.join(side, key == side[f"_{flag}_k"], "left")
    return joined.withColumn(flag, F.col(f"_{flag}_k").isNotNull()).drop(f"_{flag}_k")


def quarantine_reasons(arrivals: DataFrame, country_codes: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw arrival rows with ``reasons``, the array of validation rules each row fails.

    Lookups are broadcast after a size check; no rule needs a shuffle.
    """
    arr, dep = sas_date("arrdate"), sas_date("depdate")
    df = _known(arrivals, F.col("i94res"), country_codes, "code_num", "_res_ok")
    df = _known(df, F.col("i94cit"), country_codes, "code_num", "_cit_ok")
    df = _known(df, F.col("i94port"), cities, "code", "_port_ok")
    checks = [
        arr.isNull(),
        arr.isNotNull() & dep.isNotNull() & (dep < arr),
        F.col("i94res").isNotNull() & ~F.col("_res_ok"),
        F.col("i94cit").isNotNull() & ~F.col("_cit_ok"),
        ~F.col("_port_ok"),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, QUARANTINE_RULES)]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("reasons", reasons).drop("_res_ok", "_cit_ok", "_port_ok")


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """``cic_id, reason, n_rows`` over quarantined rows."""
    return (
        quarantined.select(F.col("cicid").alias("cic_id"), F.explode("reasons").alias("reason"))
        .groupBy("cic_id", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def quarantine_arrivals(spark: SparkSession, src: Sources, out_root: str) -> DataFrame:
    """Split arrivals into a clean table and a quarantine table with reasons; report the failures.

    Flagging is map-only (broadcast lookups, no shuffle) and deterministic,
    so each of the two writes recomputes it from the source instead of
    materialising a full copy first; together the tables hold every input
    row exactly once.
    """
    flagged = quarantine_reasons(src.arrivals, src.country_codes, src.dim_cities)
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    bad = flagged.where(F.size("reasons") > 0)
    storage.replace_table(clean, table_path(out_root, "arrivals_clean"))
    storage.replace_table(bad, table_path(out_root, "arrivals_quarantine"))
    return quarantine_report(spark.read.parquet(table_path(out_root, "arrivals_quarantine")))
