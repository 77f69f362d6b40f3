import pytest

from conftest import rows
from portolan.functions.text import US_COVERAGE_ALIASES
from portolan.operators import quality


@pytest.mark.parametrize(
    "keys,passed",
    [([1, 2, None], True), ([], True), ([1, 1, 2], False), ([None, None], False)],
)
def test_key_report(spark, keys, passed):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    (row,) = quality.key_report(df, "k", "t").collect()
    assert row["passed"] is passed
    assert row["n_rows"] == len(keys)


@pytest.mark.parametrize(
    "countries,passed",
    [(["USA"], True), (["Us"], True), (["United States of America"], True),
     (["Canada", None, "United States"], False), ([], False)],
)
def test_coverage_report(spark, countries, passed):
    df = spark.createDataFrame([(c,) for c in countries], "Country string")
    (row,) = quality.coverage_report(df, "Country", US_COVERAGE_ALIASES).collect()
    assert row["passed"] is passed


def test_orphans_count_repeats_and_skip_nulls(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,)], "k long")
    parent = spark.createDataFrame([(1,), (3,)], "k long")
    got = rows(quality.orphan_report("r", child, child["k"], parent, parent["k"], True))
    assert got == [("r", 4, 1, False)]


def test_contract_report_marks_each_difference(spark):
    from pyspark.sql.types import StructType

    actual = spark.createDataFrame([], "a string, c bigint, d int").schema
    got = rows(quality.contract_report(spark, {"t": [("a", "string"), ("b", "bigint")], "u": [("x", "int")]},
                                        {"t": actual, "u": None}))
    assert got == [
        ("t", 1, "a", "string", "a", "string", True),
        ("t", 2, "b", "bigint", "c", "bigint", False),
        ("t", 3, None, None, "d", "int", False),
        ("u", 1, "x", "int", None, None, False),
    ]
    assert isinstance(actual, StructType)
