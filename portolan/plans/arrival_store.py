"""Stored arrival records that scheduled loads keep up to date, and counts that follow them.

Records lie in buckets by ``cic_id``.  A load reads and rewrites only the
buckets that its deliveries touch and publishes them as a new version
together with the counts of arrivals, which change by plus one for every new
surviving row and minus one for every replaced one.  So the work of a load
follows the size of its deliveries, and readers see one version, never a mix.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from portolan import schemas
from portolan.functions.dates import sas_date, yyyymmdd_date
from portolan.operators.dedup import may_repeat
from portolan.plans import dashboard, model
from portolan.plans.context import Sources
from portolan.plans.pipelines import quarantine_reasons
from portolan.session import run_folder
from portolan.sources.versions import Version, Versions

log = logging.getLogger(__name__)

N_BUCKETS = 64
RAW_NAMES = [n for n, _ in schemas.RAW_ARRIVAL_COLUMNS]
RECORD_TYPES = [(n, t) for n, (_, t) in zip(schemas.ARRIVAL_NAMES, schemas.RAW_ARRIVAL_COLUMNS, strict=True)]
RECORDS = StructType(schemas.struct_of(RECORD_TYPES).fields).add("logged", DateType())
COUNT_KEYS = ["year", "month", "res", "visatype"]
COUNTS = "year double, month double, res double, visatype string, n bigint, departed bigint"
REPORT = "year double, month double, n_rows bigint, n_quarantined bigint, n_inserted bigint, n_updated bigint"


class Merged(NamedTuple):
    """What a merge wrote: folders by bucket and of the counts, and per delivery the inserted and updated records."""

    buckets: dict[str, str]
    counts: str
    changes: dict[tuple[float | None, float | None], tuple[int, int]]


def compared_rows(rows: DataFrame) -> DataFrame:
    """Incoming and ``stored`` rows of records with ``choice``, ``kept`` and ``before``.

    ``choice`` numbers a record's different rows from the best one, which is
    ``kept``.  ``before`` is the smallest number of earlier deliveries, so it
    tells when a delivery changes the record.  Only rows whose ``cic_id``
    others have too are shuffled, and they are thinned to the best one of each
    record and delivery before they meet, so a record that is delivered very
    often stays small.
    """
    marked = may_repeat(rows, ["cic_id"])
    alone = marked.where("not _again").withColumns(
        {"choice": F.lit(1), "kept": F.lit(True), "before": F.lit(None).cast("int")}
    )
    record = Window.partitionBy("cic_id")
    order = [F.desc_nulls_last("logged"), *[F.asc_nulls_last(c) for c in model.SURVIVOR_ORDER]]
    in_time = record.orderBy(F.desc("stored"), F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    delivered = Window.partitionBy("cic_id", "stored", "year", "month").orderBy(*order)
    compared = (
        marked.where("_again")
        .withColumn("_rn", F.row_number().over(delivered))
        .where("_rn = 1")
        .drop("_rn")
        .withColumn("choice", F.dense_rank().over(record.orderBy(*order)))
        .withColumn("kept", F.row_number().over(record.orderBy(*order, F.desc("stored"))) == 1)
        .withColumn("before", F.min("choice").over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
    )
    return alone.unionByName(compared).drop("_again")


class ArrivalStore:
    """The arrival records stored under ``root``, one row per ``cic_id``.

    The row with the latest logged date survives; of several, the first in
    the survivor order.  The number of buckets is fixed when the first version
    is published; a bucket should hold some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = N_BUCKETS):
        self.spark = spark
        self.versions = Versions(spark, root)
        self.n_buckets = n_buckets

    def state(self) -> tuple[Version | None, dict[str, Any]]:
        """The current version and its state; that of an empty store if there is none."""
        current = self.versions.current()
        empty = {"n_buckets": self.n_buckets, "buckets": {}, "counts": None, "dashboard": None, "loads": [], "quarantine": []}
        return current, current.state if current else empty

    def _read(self, state: dict[str, Any], buckets: list[str]) -> DataFrame:
        paths = [f"{self.versions.path(state['buckets'][b])}/bucket={b}" for b in buckets if b in state["buckets"]]
        return self.spark.read.schema(RECORDS).parquet(*paths) if paths else self.spark.createDataFrame([], RECORDS)

    def records(self) -> DataFrame:
        """All stored rows under their readable names, with ``logged``, the date they were logged."""
        state = self.state()[1]
        return self._read(state, sorted(state["buckets"]))

    def counts(self) -> DataFrame:
        """Arrivals ``n`` and departures ``departed`` by year, month, residence code and visa type."""
        return self._counts(self.state()[1])

    def _counts(self, state: dict[str, Any]) -> DataFrame:
        if state["counts"] is None:
            return self.spark.createDataFrame([], COUNTS)
        return self.spark.read.schema(COUNTS).parquet(self.versions.path(state["counts"]))

    def merge(self, batch: DataFrame) -> None:
        """Merge renamed arrival rows into the store and publish the result; merging them again changes nothing."""
        current, state = self.state()
        merged = self._merged(state, batch)
        self.publish(state | self._with(state, merged), current)

    def _with(self, state: dict[str, Any], merged: Merged) -> dict[str, Any]:
        return {"buckets": state["buckets"] | merged.buckets, "counts": merged.counts}

    def publish(self, state: dict[str, Any], after: Version | None) -> None:
        """Make ``state`` current; folders that no version but older ones use are no longer needed."""

        def folders(state: dict[str, Any]) -> set[str]:
            return {*state["buckets"].values(), state["counts"], state["dashboard"]} - {None}

        self.versions.publish(state, after)
        for left in self.versions.retire(2, folders):
            log.info("no longer used, and of an earlier run: %s", left)

    def _merged(self, state: dict[str, Any], batch: DataFrame) -> Merged:
        """Write the touched buckets and the counts as they are after ``batch``.

        :func:`compared_rows` tells which rows stay and which deliveries changed
        a record.
        """
        bucket = F.pmod(F.xxhash64("cic_id"), F.lit(state["n_buckets"])).cast("int")
        incoming = batch.select(*schemas.ARRIVAL_NAMES, yyyymmdd_date("date_logged").alias("logged"))
        touched = [str(b) for b in range(state["n_buckets"])]
        if state["buckets"]:
            touched = [str(r[0]) for r in incoming.select(bucket).distinct().collect()]  # at most one row per bucket
        rows = compared_rows(
            incoming.withColumn("stored", F.lit(False)).unionByName(
                self._read(state, touched).withColumn("stored", F.lit(True))
            )
        )
        path = run_folder(self.spark, "arrival-merge")
        rows.withColumn("bucket", bucket).write.parquet(path)
        rows = self.spark.read.parquet(path)

        folder, counts = self.versions.new_folder(), self.versions.new_folder()
        kept = rows.where("kept").select(*RECORDS.fieldNames(), "bucket")
        kept.repartition("bucket").write.partitionBy("bucket").parquet(self.versions.path(folder))
        change = F.col("kept").cast("int") - F.col("stored").cast("int")
        departed = sas_date("departure_date").isNotNull()
        changed = rows.where(change != 0).select(
            *COUNT_KEYS, change.cast("bigint").alias("n"), F.when(departed, change).otherwise(0).cast("bigint").alias("departed")
        )
        summed = self._counts(state).unionByName(changed).groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"), F.sum("departed").alias("departed"))
        summed.where("n <> 0").write.parquet(self.versions.path(counts))

        per_delivery = rows.where("not stored").groupBy("year", "month").agg(
            F.count_if(F.expr("before is null")).alias("inserted"), F.count_if(F.expr("choice < before")).alias("updated")
        )
        changes = {(r["year"], r["month"]): (r["inserted"], r["updated"]) for r in per_delivery.collect()}
        filled = {str(r[0]) for r in rows.select("bucket").distinct().collect()}
        return Merged({b: folder for b in filled}, counts, changes)

    def _quarantined(self, flagged: DataFrame, folder: str) -> dict[tuple[float | None, float | None], int]:
        """Write the rows that fail a rule; how many there are per delivery."""
        flagged.where(F.size("reasons") > 0).write.parquet(folder)
        found = self.spark.read.parquet(folder).groupBy("i94yr", "i94mon").count()
        return {(r[0], r[1]): r[2] for r in found.collect()}  # one row per delivery month

    def load(self, src: Sources, quarantine: str) -> DataFrame:
        """Load every delivery month of ``src`` that the store lacks; report all months ever loaded.

        Rows that fail a validation rule go to a folder of their own under
        ``quarantine``, with their reasons; the others are merged.  The counts
        and the dashboard table are renewed in the same version, so a load
        that is stopped at any point changes nothing, and one that is run
        again loads no delivery twice.
        """
        current, state = self.state()
        loaded = {(r[0], r[1]) for r in state["loads"]}
        months = src.arrivals.groupBy("i94yr", "i94mon").count().collect()  # one row per delivery month
        sizes = {(r[0], r[1]): r[2] for r in months if (r[0], r[1]) not in loaded}
        if sizes:
            is_new = reduce(
                lambda a, b: a | b,
                [F.col("i94yr").eqNullSafe(F.lit(y)) & F.col("i94mon").eqNullSafe(F.lit(m)) for y, m in sizes],
            )
            arrivals = src.arrivals.where(is_new) if loaded else src.arrivals
            flagged = quarantine_reasons(arrivals, src.country_codes, src.dim_cities)
            folder = f"{quarantine.rstrip('/')}/{self.versions.new_folder()}"
            bad = self._quarantined(flagged, folder)
            clean = flagged.where(F.size("reasons") == 0).select(*RAW_NAMES)
            merged = self._merged(state, model.arrivals_renamed(clean))
            new = [[*k, sizes[k], bad.get(k, 0), *merged.changes.get(k, (0, 0))] for k in sizes]
            loads = sorted(state["loads"] + new, key=lambda r: [(v is not None, v or 0) for v in r[:2]])
            state = state | self._with(state, merged) | {"loads": loads, "quarantine": [*state["quarantine"], folder]}
            state["dashboard"] = self.versions.new_folder()
            levels = dashboard.count_levels(self._counts(state), src.dim_countries)
            levels.write.parquet(self.versions.path(state["dashboard"]))
            self.publish(state, current)
        return self.spark.createDataFrame([tuple(r) for r in state["loads"]], REPORT)

    def dashboard(self) -> DataFrame:
        """The dashboard's drill-down table as of the last load."""
        return self.spark.read.parquet(self.versions.path(self.state()[1]["dashboard"]))

    def quarantined(self) -> DataFrame:
        """All rows that loads have set aside, with their ``reasons``."""
        return self.spark.read.parquet(*self.state()[1]["quarantine"])


def upsert_arrival_corrections(spark: SparkSession, batch: DataFrame, store_path: str) -> DataFrame:
    """Merge renamed arrival rows into the store at ``store_path``; its fact rows with the date they were logged.

    Only the buckets that hold the batch's records are rewritten.
    """
    store = ArrivalStore(spark, store_path)
    store.merge(batch)
    return store.records().select(*model.fact_columns(), F.col("logged").alias("date_logged"))
