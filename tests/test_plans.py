"""Physical plans keep the work on the JVM, partitioned and pruned."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from portolan import jobs
from portolan.operators.dedup import latest_per_key
from portolan.plans import model
from portolan.plans.arrival_store import compared_rows
from portolan.plans.context import Sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

CORE = [
    "fact_immigration", "arrivals_by_country", "arrivals_by_country_sql", "arrivals_by_port",
    "arrivals_by_visa_and_mode", "stay_length_by_country", "overstays", "dim_immigrants",
    "dim_countries", "code_label_entries", "foreign_key_check", "arrivals_by_state_demographics",
    "temperature_for_port_cities", "airports_for_ports", "approx_distinct_travellers_by_port",
    "overstay_rate_by_country", "overstays_by_visa_type", "arrivals_year_over_year",
    "late_delivery_profile", "lake_orphan_rows", "repeated_arrival_versions",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_pairing(spark, root, name):
    text = plan(getattr(jobs, name)(spark, root))
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in PAIRING_NODES), text


def test_survivors_drop_repeats_before_the_shuffle(spark, root):
    text = plan(Sources(spark, root).survivors)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_rows_with_an_id_of_their_own_need_no_other_columns(spark, root):
    text = plan(Sources(spark, root).survivors.select("cic_id", "mode"))
    assert "ReadSchema: struct<cicid:double,i94mode:double>" in text


def test_latest_rows_with_a_key_of_their_own_need_no_other_columns(spark, root):
    renamed = Sources(spark, root).renamed
    text = plan(latest_per_key(renamed, ["cic_id", "year"], [F.col("month")], model.SURVIVOR_ORDER).select("cic_id", "mode"))
    assert "ReadSchema: struct<cicid:double,i94yr:double,i94mode:double>" in text


def test_merged_rows_with_an_id_of_their_own_need_no_other_columns(spark, root):
    rows = Sources(spark, root).renamed.withColumns({"logged": F.lit(None).cast("date"), "stored": F.lit(False)})
    text = plan(compared_rows(rows).select("cic_id", "mode"))
    assert "ReadSchema: struct<cicid:double,i94mode:double>" in text


def test_compared_deliveries_count_one_column_at_a_time(spark, root):
    text = plan(jobs.compare_deliveries(spark, root))
    assert "Generate" not in text
    assert "ReadSchema: struct<cicid:double,i94yr:double,i94mon:double>" in text


def test_lookup_is_joined_after_aggregation(spark, root):
    text = plan(jobs.arrivals_by_country(spark, root))
    join_at = text.index("BroadcastHashJoin")
    assert "HashAggregate" in text[join_at:], "a partial count must sit below the lookup join"


def test_month_load_prunes_at_the_scan(spark, root):
    src = Sources(spark, root)
    rows = src.renamed.where("year = 2016.0 AND month = 4.0")
    text = plan(rows)
    assert "EqualTo(i94yr,2016.0)" in text and "EqualTo(i94mon,4.0)" in text


def test_column_pruning_reaches_the_scan(spark, root):
    text = plan(jobs.us_airports_by_region_type(spark, root))
    assert "ReadSchema: struct<ident:string,type:string,iso_country:string,iso_region:string>" in text
