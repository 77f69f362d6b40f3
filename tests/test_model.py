import datetime as dt

import pytest

from arrival_rows import arrival, frame
from compare import diff_rows
from conftest import rows
from portolan.operators.dedup import first_per_key
from portolan.operators.keys import add_range_starts, number_in_ranges
from portolan.plans import analytics, model
from portolan.sources import labels
from test_labels import LABEL_FILE

# Edge cases: exact and conflicting duplicates, no departure, unknown and NULL country.
ARRIVALS = [
    arrival(1.0),
    arrival(1.0),
    arrival(2.0, res=101.0, arrdate=20566.0, depdate=None),
    arrival(2.0, res=103.0, arrdate=20566.0, depdate=20574.0),
    arrival(3.0, res=999.0, arrdate=20574.0, depdate=None),
    arrival(4.0, month=2.0, res=None, arrdate=20513.0, depdate=20545.0),
]


@pytest.fixture
def survivors(spark):
    return model.arrival_survivors(model.arrivals_renamed(frame(spark, ARRIVALS)))


@pytest.fixture
def codes(spark):
    lines = spark.createDataFrame(list(enumerate(LABEL_FILE)), "line_no bigint, line string")
    return labels.numeric_lookup(model.dim_countries(labels.entries(lines)), "country")


def test_fact_keeps_one_row_per_id_with_lower_res_first(survivors):
    fact = {r["cic_id"]: r for r in model.fact_immigration(survivors).collect()}
    assert sorted(fact) == [1.0, 2.0, 3.0, 4.0]
    assert fact[2.0]["departure_date"] is None
    assert fact[4.0]["arrival_date"] == dt.date(2016, 2, 29)
    assert {r["cic_id"]: r["res"] for r in survivors.collect()}[2.0] == 101.0


def test_arrivals_by_country_counts_unknown_as_null(survivors, codes):
    got = sorted(rows(analytics.arrivals_by_country(survivors, codes)), key=str)
    assert got == sorted([(2016.0, 4.0, "NORTH; UPPER", 2), (2016.0, 4.0, None, 1), (2016.0, 2.0, None, 1)], key=str)


def test_sql_form_drops_unknown_countries(spark, survivors):
    lines = spark.createDataFrame(list(enumerate(LABEL_FILE)), "line_no bigint, line string")
    countries = model.dim_countries(labels.entries(lines))
    got = rows(analytics.arrivals_by_country_sql(
        spark, model.fact_immigration(survivors), model.dim_immigrants(survivors), countries))
    assert got == [(2016.0, 4.0, "NORTH; UPPER", 2)]


def test_arrivals_by_month(survivors):
    got = sorted(rows(analytics.arrivals_by_month(model.fact_immigration(survivors))))
    assert got == [(2.0, 2016.0, 1), (4.0, 2016.0, 3)]


def test_non_numeric_codes_match_nothing(spark, survivors):
    lookup = spark.createDataFrame([("XX", "NOWHERE"), ("101", "NORTH")], "code string, country string")
    got = sorted(rows(analytics.arrivals_by_country(survivors, labels.numeric_lookup(lookup, "country"))), key=str)
    assert (2016.0, 4.0, "NORTH", 2) in got and all(r[2] != "NOWHERE" for r in got)


def test_positional_rename_rejects_wrong_width(spark):
    df = frame(spark, ARRIVALS).drop("visatype")
    with pytest.raises(model.ColumnCountError):
        model.arrivals_renamed(df)


def test_ids_are_ranks_whatever_the_partitioning(spark):
    many = [arrival(float(i * 7 % 1000)) for i in range(1000)]
    renamed = model.arrivals_renamed(frame(spark, many))
    a = rows(model.dim_immigrants(model.arrival_survivors(renamed.repartition(7)), n_buckets=5))
    b = rows(model.dim_immigrants(model.arrival_survivors(renamed.repartition(3)), n_buckets=13))
    assert sorted(a) == sorted(b)
    assert sorted((r[0], r[1]) for r in a) == [(i + 1, float(i)) for i in range(1000)]


def test_one_row_per_key_whatever_the_key(spark):
    keys = [None, None, float("nan"), float("nan"), 0.0, -0.0, 1.0, 2.0, 2.0, 2.0, *map(float, range(10, 60))]
    df = spark.createDataFrame([(k, 100 - n) for n, k in enumerate(keys)], "k double, n int")
    got = {str(r.k).replace("-", ""): r.n for r in first_per_key(df, "k", ["n"]).collect()}
    want = {}
    for n, k in enumerate(keys):
        want[str(k).replace("-", "")] = 100 - n
    assert got == want and first_per_key(df, "k", ["n"]).count() == len(want)


def test_written_rows_get_their_ids_from_what_was_written(spark):
    keys = [None, None, float("nan"), 0.0, -0.0, 1.0, 2.0, 2.0, 2.0, *map(float, range(10, 60))]
    df = spark.createDataFrame([(k,) for k in keys], "k double").repartition(5)
    numbered = number_in_ranges(df, "k", df, n_buckets=7).localCheckpoint()
    assert numbered.where("_repeated").count() == 4
    found = add_range_starts(numbered, numbered).orderBy("id").collect()
    assert [r.id for r in found] == list(range(1, len(keys) + 1))
    assert [r.k for r in found][:-3] == sorted(keys[3:])
    assert [str(r.k) for r in found[-3:]] == ["nan", "None", "None"]


def test_surviving_values_are_those_of_the_surviving_rows(spark):
    different = [
        arrival(1.0, res=102.0, i94cit=None), arrival(1.0, res=103.0, i94cit=5.0), arrival(1.0, res=101.0, i94cit=7.0),
        arrival(2.0, month=5.0, res=101.0), arrival(2.0, month=4.0, res=None), arrival(2.0, month=4.0, res=None, i94port="BBB"),
        arrival(3.0), arrival(3.0), arrival(4.0, month=None), arrival(None, res=104.0), arrival(None, res=103.0),
    ]
    renamed = model.arrivals_renamed(frame(spark, different))
    columns = ["year", "month", "res"]
    got = rows(model.surviving_values(renamed, columns))
    assert diff_rows(got, rows(model.arrival_survivors(renamed).select("cic_id", *columns))) == []
