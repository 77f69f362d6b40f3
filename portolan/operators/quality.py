"""Data-quality checks that return report DataFrames with a ``passed`` column.

Each check reduces its input on the cluster to a few numbers; nothing but
the final report rows ever reaches the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from portolan.functions.text import in_aliases
from portolan.operators.joins import small_side

log = logging.getLogger(__name__)


def key_report(df: DataFrame, key: str, name: str) -> DataFrame:
    """``input, n_rows, n_keys, n_duplicate_keys, passed`` for one key column.

    NULL counts as one key value; an empty input passes.  One shuffle of the
    key column alone, with map-side partial counts.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_n") > 1).alias("n_duplicate_keys"),
    ).select(
        F.lit(name).alias("input"),
        "n_rows",
        "n_keys",
        "n_duplicate_keys",
        (F.col("n_duplicate_keys") == 0).alias("passed"),
    )


def coverage_report(df: DataFrame, column: str, aliases: Iterable[str]) -> DataFrame:
    """``n_rows, n_matching, passed``: rows whose lower-cased ``column`` is an alias."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(in_aliases(column, aliases)).alias("n_matching"),
    ).withColumn("passed", F.col("n_matching") > 0)


def orphan_report(
    relation: str, child: DataFrame, child_key, parent: DataFrame, parent_key,
    small_parent: bool = False,
) -> DataFrame:
    """``relation, n_child_rows, n_orphans, passed`` for one foreign-key relation.

    ``child_key`` and ``parent_key`` are Columns of their frames.  Child rows
    are counted per key first, so the join only sees distinct keys; a parent
    of bounded size (a code list) is broadcast once its size is checked.
    """
    per_key = child.where(child_key.isNotNull()).groupBy(child_key.alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = parent.select(parent_key.alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    if small_parent:
        keys = small_side(keys)
    matched = per_key.join(keys, per_key["_k"] == keys["_pk"], "left")
    return matched.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_child_rows"),
        F.coalesce(F.sum(F.when(F.col("_pk").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("n_orphans"),
    ).select(
        F.lit(relation).alias("relation"),
        "n_child_rows",
        "n_orphans",
        (F.col("n_orphans") == 0).alias("passed"),
    )


def lake_key_relations(
    fact: DataFrame,
    immigrants: DataFrame,
    flights: DataFrame,
    country_codes: DataFrame,
    cities: DataFrame,
    arrivals: DataFrame,
) -> DataFrame:
    """Orphan counts of the lake's five declared key relations.

    Country codes match as numbers (``country_codes`` is keyed by
    ``code_num``); ports match as exact text.
    """
    reports = [
        orphan_report("dim_immigrants.cic_id -> fact_immigration.cic_id",
                      immigrants, immigrants["cic_id"], fact, fact["cic_id"]),
        orphan_report("dim_flight_details.cic_id -> fact_immigration.cic_id",
                      flights, flights["cic_id"], fact, fact["cic_id"]),
        orphan_report("dim_immigrants.cit -> dim_countries.code",
                      immigrants, immigrants["cit"], country_codes, country_codes["code_num"], True),
        orphan_report("dim_immigrants.res -> dim_countries.code",
                      immigrants, immigrants["res"], country_codes, country_codes["code_num"], True),
        orphan_report("arrivals.i94port -> dim_cities.code",
                      arrivals, arrivals["i94port"], cities, cities["code"], True),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def orphan_keys(relation: str, child: DataFrame, child_key, parent: DataFrame, parent_key) -> DataFrame:
    """``relation, key, n_rows``: each child key value that matches no parent, with its row count.

    Child rows are counted per key before the anti-join, and the parent is
    broadcast only after a size check.
    """
    per_key = child.where(child_key.isNotNull()).groupBy(child_key.alias("_k")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    keys = small_side(parent.select(parent_key.alias("_pk")).where(F.col("_pk").isNotNull()).distinct())
    orphans = per_key.join(keys, per_key["_k"] == keys["_pk"], "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), F.col("_k").cast("string").alias("key"), "n_rows")


def lake_orphan_keys(
    fact: DataFrame,
    immigrants: DataFrame,
    flights: DataFrame,
    country_codes: DataFrame,
    cities: DataFrame,
    arrivals: DataFrame,
) -> DataFrame:
    """The orphan key values behind :func:`lake_key_relations`, one row per relation and key."""
    parts = [
        orphan_keys("dim_immigrants.cic_id -> fact_immigration.cic_id",
                    immigrants, immigrants["cic_id"], fact, fact["cic_id"]),
        orphan_keys("dim_flight_details.cic_id -> fact_immigration.cic_id",
                    flights, flights["cic_id"], fact, fact["cic_id"]),
        orphan_keys("dim_immigrants.cit -> dim_countries.code",
                    immigrants, immigrants["cit"], country_codes, country_codes["code_num"]),
        orphan_keys("dim_immigrants.res -> dim_countries.code",
                    immigrants, immigrants["res"], country_codes, country_codes["code_num"]),
        orphan_keys("arrivals.i94port -> dim_cities.code",
                    arrivals, arrivals["i94port"], cities, cities["code"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warn_unless_passed(report: DataFrame, what: str) -> bool:
    """Log a warning for each failing report row; True when all passed.

    Collects the report rows, which are a handful by construction.
    """
    rows = report.collect()
    ok = True
    for row in rows:
        if not row["passed"]:
            ok = False
            log.warning("%s failed: %s", what, row.asDict())
    return ok


def schema_rows(schema: StructType) -> list[tuple[int, str, str]]:
    """``(position, name, simple type)`` of a schema, 1-based; nullability ignored."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


def contract_report(
    spark: SparkSession,
    expected: dict[str, list[tuple[str, str]]],
    actual: dict[str, StructType | None],
) -> DataFrame:
    """Position-by-position comparison of actual schemas with contracts.

    One row per table and position present on either side; a missing table
    (``None``) gives NULL actual names and types.  The inputs are schemas,
    which the driver already holds, so the report is built from them directly.
    """
    rows = []
    for table, columns in expected.items():
        schema = actual.get(table)
        got = schema_rows(schema) if schema is not None else []
        width = max(len(columns), len(got))
        for pos in range(1, width + 1):
            en, et = columns[pos - 1] if pos <= len(columns) else (None, None)
            an, at = (got[pos - 1][1], got[pos - 1][2]) if pos <= len(got) else (None, None)
            rows.append((table, pos, en, et, an, at, en is not None and en == an and et == at))
    return spark.createDataFrame(
        rows,
        "table string, position int, expected_name string, expected_type string, "
        "actual_name string, actual_type string, passed boolean",
    )


def value_counts(df: DataFrame, *keys: Column) -> DataFrame:
    """``column, value, n`` and ``keys``: how many rows have each value of each column, as text.

    NULL, NaN, empty text and text of spaces only are missing, which gives one
    NULL value.  Every column is counted by itself, in its own type, so a task
    holds the values of one column at a time and not those of all.
    """

    def counts(field: StructField) -> DataFrame:
        value = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("double", "float"):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # -0.0 becomes 0.0
        else:
            value = F.when(F.trim(value.cast("string")) != "", value.cast("string"))
        rows = df.select(*keys, value.alias("value"))
        counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
        return counted.withColumns({"value": F.col("value").cast("string"), "column": F.lit(field.name)})

    return reduce(DataFrame.unionByName, map(counts, df.schema))


def compare_deliveries(df: DataFrame, year: str, month: str) -> DataFrame:
    """Every delivery month's columns beside those of the month delivered before it.

    ``missing_share`` is the share of rows without a value, ``n_new_values``
    counts values that no earlier month has, and ``shift`` is how far a
    column's values moved since the month before: 0 if every value has the
    same share of the rows, 1 if no value is found in both.

    Rows are counted per month, column and value first.  A value's counts then
    stand in the order of their months, each beside the one before.
    """
    months = df.groupBy(F.col(year).alias("year"), F.col(month).alias("month")).agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))  # one row per month
    months = small_side(months.withColumn("number", F.row_number().over(order)))
    found = value_counts(df, F.col(year).alias("_year"), F.col(month).alias("_month")).join(
        months, F.col("_year").eqNullSafe(F.col("year")) & F.col("_month").eqNullSafe(F.col("month"))
    )
    in_time = Window.partitionBy("column", "value").orderBy("number")
    follows = F.col("last_number") == F.col("number") - 1
    stays = F.coalesce(F.col("next_number") == F.col("number") + 1, F.lit(False))
    moved = (
        found.select("column", "value", "number", (F.col("n") / F.col("n_rows")).alias("share"))
        .withColumns(
            {
                "last_number": F.lag("number").over(in_time),
                "last_share": F.lag("share").over(in_time),
                "next_number": F.lead("number").over(in_time),
            }
        )
        .groupBy("column", "number")
        .agg(
            F.coalesce(F.max(F.when(F.col("value").isNull(), F.col("share"))), F.lit(0.0)).alias("missing_share"),
            F.count_if(F.col("value").isNotNull() & F.col("last_number").isNull()).alias("n_new_values"),
            F.sum(F.abs(F.col("share") - F.when(follows, F.col("last_share")).otherwise(0.0))).alias("moved"),
            F.sum(F.when(stays, 0.0).otherwise(F.col("share"))).alias("gone"),
        )
    )
    gone_before = F.lag("gone").over(Window.partitionBy("column").orderBy("number"))  # one row per month
    moved = moved.withColumn("shift", F.least((F.col("moved") + gone_before) / 2, F.lit(1.0)))
    return moved.join(months, "number").select(
        "year", "month", "column", "n_rows", "missing_share", "n_new_values",
        F.when(F.col("number") > 1, F.col("shift")).alias("shift"),
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Missing and distinct values of every column of ``df``, and its repeated rows.

    NULL, NaN, empty text and text of spaces only are missing.  Values are
    counted per column and value first, which folds repeats before the
    shuffle.
    """
    found = (
        value_counts(df)
        .groupBy("column")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
            F.count("value").alias("n_distinct"),
        )
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    n_distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    counts = names.join(found, "column", "left").na.fill(0)
    return counts.select(
        F.lit(table).alias("table"), "column", "n_rows", "n_missing", "n_distinct",
        (F.col("n_rows") - n_distinct_rows).alias("n_repeated_rows"),
    )
