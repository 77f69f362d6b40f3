"""Approximate aggregates against exact answers, within their stated error."""

import pytest
from pyspark.sql import functions as F

from portolan import jobs
from portolan.plans.context import Sources


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_travellers_within_error_and_exact_when_small(spark, root):
    got = {r[0]: r[1] for r in jobs.approx_distinct_travellers_by_port(spark, root).collect()}
    exact = {r[0]: r[1] for r in Sources(spark, root).arrivals.groupBy("i94port")
             .agg(F.count_distinct("admnnum")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - n) / max(n, 1) for p, n in exact.items()]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[p] == n for p, n in exact.items() if n <= 1000)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(x < v for x in values)
    hi = sum(x <= v for x in values)
    tol = 0 if n <= 100 else 0.01 * n
    return lo - tol <= q * n <= hi + tol + 1


def test_age_quartiles_rank_error(spark, root):
    src = Sources(spark, root)
    ages = {}
    for r in src.survivors.select("visatype", "age").collect():
        if r[1] is not None and r[1] == r[1]:
            ages.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_age_quantiles_by_visa(spark, root).collect():
        for q, v in zip((0.25, 0.5, 0.75), (r["p25"], r["p50"], r["p75"])):
            assert _rank_ok(ages[r["visatype"]], v, q)


def test_stay_percentiles_rank_error(spark, root):
    src = Sources(spark, root)
    stays = {}
    facts = src.arrival_facts.where("departure_date >= arrival_date")
    from portolan.plans.analytics import decode

    for r in decode(facts.select("res", F.datediff("departure_date", "arrival_date").alias("s")), "res",
                    src.country_codes, "country").collect():
        stays.setdefault(r["country"], []).append(r["s"])
    for r in jobs.approx_stay_percentiles_by_country(spark, root).collect():
        assert _rank_ok(stays[r["country"]], r["p50_stay_days"], 0.5)
        assert _rank_ok(stays[r["country"]], r["p90_stay_days"], 0.9)


def test_top_ports_include_hot_port_and_nothing_small(spark, root):
    arrivals = Sources(spark, root).arrivals
    n = arrivals.count()
    counts = {r[0]: r[1] for r in arrivals.groupBy("i94port").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_ports(spark, root).collect()}
    hot = max(counts, key=counts.get)
    assert hot in got
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)
    assert all(p in got for p, c in counts.items() if c >= 0.01 * n)
