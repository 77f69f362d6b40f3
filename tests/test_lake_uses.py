"""Monthly loads, the dashboard, the wide table, forecasts and profiles on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arrival_rows import arrival, frame
from conftest import rows
from portolan.operators.quality import column_profile
from portolan.plans import dashboard, pipelines
from portolan.plans.context import Sources
from portolan.plans.forecast import arrivals_forecast
from portolan.sources.tables import table_path


def _source(spark, folder, arrivals):
    frame(spark, arrivals).write.mode("overwrite").parquet(table_path(str(folder), "arrivals"))
    return Sources(spark, str(folder))


def test_month_loads_fill_gaps_and_leave_the_rest(spark, tmp_path):
    first = [arrival(1.0, month=1.0), arrival(1.0, month=1.0), arrival(2.0, month=1.0), arrival(2.0, month=2.0), arrival(3.0, month=2.0)]
    src, store = _source(spark, tmp_path / "raw", first), str(tmp_path / "fact")
    want = [(2016.0, 1.0, 3, 2, 2), (2016.0, 2.0, 2, 2, 1)]
    assert rows(pipelines.load_arrival_months(spark, src, store)) == want

    def stamps():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "fact").rglob("*.parquet")}

    before = stamps()
    assert rows(pipelines.load_arrival_months(spark, src, store)) == want
    assert stamps() == before

    # A load that broke off left one of January's two rows.
    kept = rows(pipelines.read_fact_month(spark, store, 2016.0, 1.0))[:1]
    part = spark.createDataFrame(kept, pipelines.FACT_SCHEMA)
    part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(store)
    assert rows(pipelines.load_arrival_months(spark, src, store)) == want
    after = stamps()
    assert {p for p in after if "month=2.0" in str(p)} == {p for p in before if "month=2.0" in str(p)}

    pipelines.load_arrival_months(spark, src, store, again=[(2016.0, 2.0)])
    assert not {p for p in stamps() if "month=2.0" in str(p)} & set(after)


def test_dashboard_levels(spark, tmp_path):
    lake, out = str(tmp_path / "lake"), str(tmp_path / "dashboard")
    left = dt.date(2016, 5, 1)
    spark.createDataFrame(
        [(1.0, 2016.0, 4.0, left, "B2"), (2.0, 2016.0, 4.0, None, "B2"), (3.0, 2016.0, 5.0, left, "WT")],
        "cic_id double, year double, month double, departure_date date, visatype string",
    ).write.parquet(table_path(lake, "fact_immigration"))
    spark.createDataFrame([(1.0, 101.0), (2.0, 101.0), (3.0, 999.0)], "cic_id double, res double").write.parquet(
        table_path(lake, "dim_immigrants"))
    spark.createDataFrame([(1, "101", "ALBANIA")], "id bigint, code string, country string").write.parquet(
        table_path(lake, "dim_countries"))
    assert set(rows(dashboard.refresh_dashboard(spark, lake, out))) == {
        ("all", None, None, None, None, 3, 2),
        ("year", 2016.0, None, None, None, 3, 2),
        ("month", 2016.0, 4.0, None, None, 2, 1),
        ("month", 2016.0, 5.0, None, None, 1, 1),
        ("country", 2016.0, 4.0, "ALBANIA", None, 2, 1),
        ("country", 2016.0, 5.0, None, None, 1, 1),
        ("visatype", 2016.0, 4.0, "ALBANIA", "B2", 2, 1),
        ("visatype", 2016.0, 5.0, None, "WT", 1, 1),
    }
    spark.createDataFrame([(1.0,)], "cic_id double").write.mode("overwrite").parquet(table_path(lake, "dim_immigrants"))
    with pytest.raises(Exception, match="res"):
        dashboard.refresh_dashboard(spark, lake, out)
    assert spark.read.parquet(out).count() == 8


def test_forecast_repeats_the_year_before(spark):
    counts = [(2015.0, 3.0, "A", 7), (2016.0, 1.0, "A", 5), (2016.0, 3.0, "A", 9), (2016.0, 3.0, None, 1), (2016.0, 13.0, "A", 4)]
    df = spark.createDataFrame(counts, "year double, month double, country string, number_of_arrivals bigint")
    got = {(r[0], r[1].isoformat()[:7]): r[2:] for r in rows(arrivals_forecast(df))}
    assert len(got) == 12
    assert got["A", "2016-01"] == (True, 5, 0.0)
    assert got["A", "2016-03"] == (True, 9, 7.0)
    assert got["A", "2016-02"] == (True, 0, 0.0)
    assert got[None, "2016-04"] == (False, None, 0.0)


def test_column_profile_counts_missing_and_distinct(spark):
    df = spark.createDataFrame(
        [(0.0, "a"), (-0.0, "a"), (float("nan"), " "), (None, ""), (1.0, "A ")], "x double, t string")
    assert sorted(rows(column_profile(df, "made"))) == [("made", "t", 5, 2, 2, 1), ("made", "x", 5, 2, 2, 1)]
    assert sorted(rows(column_profile(df.where(F.lit(False)), "none"))) == [("none", "t", 0, 0, 0, 0), ("none", "x", 0, 0, 0, 0)]
