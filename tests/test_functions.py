import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from portolan.functions import dates, text


def _eval(spark, expr, values, kind):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_sas_date_edges(spark):
    values = [0.0, 1.9, -1.0, -0.5, 20513.0, 20566.0, -715509.0, 2936549.0,
              None, math.nan, math.inf, 2936550.0, 1e12, -715509.5]
    expected = [dt.date(1960, 1, 1), dt.date(1960, 1, 2), dt.date(1959, 12, 31), dt.date(1959, 12, 31),
                dt.date(2016, 2, 29), dt.date(2016, 4, 22), dt.date(1, 1, 1), dt.date(9999, 12, 31),
                None, None, None, None, None, None]
    assert _eval(spark, dates.sas_date, values, "double") == expected


def test_yyyymmdd_and_mmddyyyy(spark):
    got = _eval(spark, dates.yyyymmdd_date, ["20160422", "20160230", "2016042", "D/S", None, "2016x422"], "string")
    assert got == [dt.date(2016, 4, 22), None, None, None, None, None]
    got = _eval(spark, dates.mmddyyyy_date, ["04222016", "02302016", "D/S", "13012016", None], "string")
    assert got == [dt.date(2016, 4, 22), None, None, None, None]


def test_a_text_is_read_as_a_date_once(spark):
    df = spark.createDataFrame([], "x string").select(dates.mmddyyyy_date("x").alias("d"))
    plan = df._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("as date)") == 1


def test_iso_date_and_text(spark):
    assert _eval(spark, dates.iso_date, ["2013-09-01", "2013-9-1", "x", None], "string") == [
        dt.date(2013, 9, 1), None, None, None]
    df = spark.createDataFrame([(dt.date(2016, 4, 22),), (None,)], "d date")
    assert [r[0] for r in df.select(dates.iso_text("d")).collect()] == ["2016-04-22", None]


def test_text_helpers(spark):
    assert _eval(spark, lambda c: text.strip_chars(c), ["\t'AAA'\t", "  x  ", None], "string") == ["AAA", "x", None]
    assert _eval(spark, lambda c: text.split_part_or_null(c, ",", 1), ["A, B", "A", "A,B,C"], "string") == [" B", None, "B"]
    assert _eval(spark, text.int_or_null, ["12", " 7 ", "1.5", "x", None, "-3"], "string") == [12, 7, None, None, None, -3]
    assert _eval(spark, text.number_or_null, ["1.5", "-2", ".5", "abc", "NaN", None], "string") == [1.5, -2.0, 0.5, None, None, None]


@pytest.mark.parametrize(
    "country,alias",
    [("USA", True), ("Us", True), ("United States of America", True), ("United States", False),
     (" us", False), ("Canada", False), (None, False)],
)
def test_coverage_alias_is_case_blind_but_not_trimmed(spark, country, alias):
    got = _eval(spark, lambda c: text.in_aliases(c, text.US_COVERAGE_ALIASES), [country], "string")
    assert got == [alias]
