"""Visit histories and daily presence on made-up arrivals with literal results."""

import datetime as dt

from conftest import rows
from portolan.plans import analytics

FACTS = "cic_id double, admission_number double, address string, arrival_date date, departure_date date"


def day(n):
    return dt.date(2016, 1, n) if n else None


def facts(spark):
    made_up = [(1, 7, "ny", 1, 3), (2, 7, "NY", 5, None), (3, 8, "NY", 3, 3), (4, 7, None, None, 9), (5, 8, "CA", 9, 2)]
    return spark.createDataFrame([(float(i), float(a), s, day(x), day(y)) for i, a, s, x, y in made_up], FACTS)


def test_visitors_present_by_day(spark):
    got = sorted(rows(analytics.visitors_present_by_day(facts(spark))), key=str)
    assert got == [("NY", day(1), 1, 0, 1), ("NY", day(3), 1, 2, 0), ("NY", day(5), 1, 0, 1)]


def test_return_visits(spark):
    got = sorted(rows(analytics.return_visits(facts(spark))))
    assert got == [(1, 7, 1, None, None), (2, 7, 2, 1, 2), (3, 8, 1, None, None), (4, 7, 3, 2, None), (5, 8, 2, 3, 6)]
