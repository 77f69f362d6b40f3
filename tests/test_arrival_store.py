"""Scheduled loads into the bucketed store against merges of everything at once."""

import random

import pytest
from pyspark.sql import functions as F

from arrival_rows import arrival, frame
from conftest import rows
from portolan import schemas
from portolan.functions.dates import yyyymmdd_date
from portolan.operators.dedup import latest_per_key
from portolan.plans import dashboard, model
from portolan.plans.arrival_store import ArrivalStore
from portolan.plans.context import Sources
from portolan.sources.tables import table_path


@pytest.fixture(scope="module")
def labels(data_dir):
    return f"{data_dir}/sf0.001"


def source(spark, labels, folder, arrivals):
    """Sources with these arrivals and the given code labels."""
    frame(spark, arrivals).write.mode("overwrite").parquet(table_path(str(folder), "arrivals"))
    src = Sources(spark, str(folder))
    src.label_lines = Sources(spark, labels).label_lines
    return src


def clean_codes(spark, labels):
    src = Sources(spark, labels)
    code = int(src.country_codes.agg(F.min("code_num")).first()[0])
    return {"i94res": float(code), "i94cit": float(code), "i94port": src.dim_cities.agg(F.min("code")).first()[0]}


def ordered(df):
    return sorted(rows(df), key=str)


def deliveries(codes, seed, months, n):
    """Made-up deliveries with repeats, corrections and bad rows."""
    draw, found = random.Random(seed), []
    for month in months:
        for _ in range(n):
            values = codes | {"dtadfile": draw.choice(["20160401", "20160502", "junk", None]), "visatype": draw.choice(["B2", "WT"])}
            if draw.random() < 0.1:
                values["i94port"] = "?"
            found += [arrival(float(draw.randint(1, 25)), month=float(month), **values)] * draw.randint(1, 2)
    return found


def plain_report(arrivals, codes):
    """The report and the surviving rows, by following every delivery in order."""
    raw = [n for n, _ in schemas.RAW_ARRIVAL_COLUMNS]
    arrivals = [dict(zip(raw, r, strict=True)) for r in arrivals]

    def preference(r):
        logged = r["dtadfile"] if (r["dtadfile"] or "").isdigit() else ""
        return (-int(logged or 0), [(r[c] is None, r[c] if r[c] is not None else 0) for c in raw[1:]])

    kept, report = {}, []
    for month in sorted({r["i94mon"] for r in arrivals}):
        before, own = dict(kept), [r for r in arrivals if r["i94mon"] == month]
        clean = [r for r in own if r["i94port"] == codes["i94port"]]
        for r in clean:
            old = kept.get(r["cicid"])
            if old is None or preference(r) < preference(old):
                kept[r["cicid"]] = r
        new = len(kept.keys() - before.keys())
        updated = sum(kept[k] != before[k] for k in before)
        report.append((2016.0, month, len(own), len(own) - len(clean), new, updated))
    return report, kept


def test_loads_follow_every_delivery(spark, labels, tmp_path):
    codes = clean_codes(spark, labels)
    first, later = deliveries(codes, 1, [1, 2, 3], 30), deliveries(codes, 2, [4, 5], 20)
    store = ArrivalStore(spark, str(tmp_path / "store"), n_buckets=5)
    aside = str(tmp_path / "aside")
    store.load(source(spark, labels, tmp_path / "raw", first), aside)
    src = source(spark, labels, tmp_path / "raw", first + later)
    report, kept = plain_report(first + later, codes)
    assert rows(store.load(src, aside)) == report
    assert ordered(store.records().drop("logged")) == sorted((tuple(r.values()) for r in kept.values()), key=str)
    assert store.quarantined().count() == sum(r[3] for r in report)

    at_once = ArrivalStore(spark, str(tmp_path / "other"))
    assert rows(at_once.load(src, str(tmp_path / "elsewhere"))) == report
    assert ordered(at_once.records()) == ordered(store.records())
    assert ordered(at_once.dashboard()) == ordered(store.dashboard())

    stored = store.records()
    full = dashboard.arrival_levels(
        model.fact_immigration(stored), stored.select(*model.IMMIGRANT_COLUMNS), src.dim_countries)
    assert ordered(store.dashboard()) == ordered(full)

    version = store.versions.current()
    assert rows(store.load(src, aside)) == report and store.versions.current() == version


def test_small_delivery_rewrites_only_its_buckets(spark, labels, tmp_path):
    codes = clean_codes(spark, labels)
    store = ArrivalStore(spark, str(tmp_path / "store"), n_buckets=16)
    many = [arrival(float(k), month=1.0, **codes) for k in range(200)]
    store.load(source(spark, labels, tmp_path / "raw", many), str(tmp_path / "aside"))
    before = store.versions.current().state["buckets"]
    few = [arrival(float(k), month=2.0, **codes) for k in (7, 7, 500)]
    report = store.load(source(spark, labels, tmp_path / "raw", few), str(tmp_path / "aside"))
    after = store.versions.current().state["buckets"]
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2
    assert rows(report)[1][2:] == (3, 0, 1, 0) and store.records().count() == 201
    assert store.counts().agg(F.sum("n")).first()[0] == 201


@pytest.mark.parametrize("step", ["_merged", "publish"])
def test_stopped_load_changes_nothing_and_can_run_again(spark, labels, tmp_path, monkeypatch, step):
    codes = clean_codes(spark, labels)
    src = source(spark, labels, tmp_path / "raw", deliveries(codes, 3, [1, 2], 10))
    store, aside = ArrivalStore(spark, str(tmp_path / "store"), n_buckets=3), str(tmp_path / "aside")
    with monkeypatch.context() as m:
        m.setattr(ArrivalStore, step, lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load(src, aside)
    assert store.versions.current() is None and store.records().count() == 0
    report = rows(store.load(src, aside))
    assert store.quarantined().count() == sum(r[3] for r in report)


def test_merging_again_or_in_another_order_changes_nothing(spark, labels, tmp_path):
    codes = clean_codes(spark, labels)
    batch = frame(spark, deliveries(codes, 4, [1, 2, 3], 20))
    logged = model.arrivals_renamed(batch).withColumn("logged", yyyymmdd_date("date_logged"))
    want = ordered(latest_per_key(logged, "cic_id", [F.col("logged")], model.SURVIVOR_ORDER))
    store = ArrivalStore(spark, str(tmp_path / "parts"), n_buckets=4)
    for month in (3, 1, 2, 1):
        store.merge(model.arrivals_renamed(batch.where(F.col("i94mon") == month)))
    assert ordered(store.records()) == want
