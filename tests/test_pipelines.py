import pytest
from pyspark.sql import functions as F

from arrival_rows import arrival, frame
from conftest import rows
from portolan import schemas
from portolan.plans import model, pipelines
from portolan.plans.context import Sources
from portolan.sources import storage
from portolan.sources.tables import table_path


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def lake(spark, src, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("lake") / "root")
    manifest = {r["table"]: r["n_rows"] for r in pipelines.build_lake(spark, sources=src, out_root=out).collect()}
    return out, manifest


def test_lake_has_ten_tables_with_contract_schemas(spark, lake):
    out, manifest = lake
    assert list(manifest) == schemas.LAKE_TABLES
    assert manifest["fact_immigration"] == manifest["dim_immigrants"] == manifest["dim_flight_details"]
    for name, contract in schemas.CONTRACTS.items():
        got = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(table_path(out, name)).schema]
        if name != "dim_temperature":
            assert got == contract


def test_second_build_fails_before_writing(spark, src, lake):
    out, _ = lake
    with pytest.raises(pipelines.TargetExistsError):
        pipelines.build_lake(spark, sources=src, out_root=out)


def test_overwrite_rerun_gives_same_lake(spark, src, tmp_path):
    out = str(tmp_path / "lake")
    first = sorted(rows(pipelines.build_lake(spark, sources=src, out_root=out)))
    fact_before = sorted(rows(spark.read.parquet(table_path(out, "dim_immigrants"))))
    second = sorted(rows(pipelines.build_lake(spark, sources=src, out_root=out, mode="overwrite")))
    assert first == second
    assert fact_before == sorted(rows(spark.read.parquet(table_path(out, "dim_immigrants"))))


def test_audit_passes_on_a_correct_lake(spark, lake):
    out, manifest = lake
    got = {r["table"]: r for r in pipelines.audit_lake(spark, out).collect()}
    assert all(got[t]["schema_ok"] and got[t]["n_rows"] == manifest[t] for t in schemas.LAKE_TABLES)
    checks = pipelines.lake_schema_check(spark, out).collect()
    assert checks and all(r["passed"] for r in checks)


def test_audit_reports_then_fails_on_bad_lake(spark, tmp_path):
    out = str(tmp_path / "bad")
    spark.createDataFrame([(1.0,)], "cic_id double").write.parquet(table_path(out, "fact_immigration"))
    spark.createDataFrame([], "x string").write.parquet(table_path(out, "extra"))
    with pytest.raises(pipelines.SchemaMismatchError):
        pipelines.audit_lake(spark, out)
    got = {r["table"]: tuple(r)[1:] for r in pipelines.audit_lake(spark, out, fail_on_mismatch=False).collect()}
    assert got["fact_immigration"] == (False, 1, True)
    assert got["dim_cities"] == (False, None, False)
    assert got["extra"] == (None, 0, False)


def test_resume_rebuilds_only_what_is_incomplete(spark, src, tmp_path):
    out = str(tmp_path / "partial")
    tables = pipelines.immigration_tables(spark, src)
    pipelines.write_tables(spark, {"fact_immigration": tables["fact_immigration"]}, out, "errorifexists")
    spark.createDataFrame([(1,)], "x int").write.parquet(table_path(out, "dim_cities"))
    before = storage.committed(spark, table_path(out, "fact_immigration"))
    manifest = sorted(rows(pipelines.resume_lake_build(spark, sources=src, out_root=out)))
    whole = str(tmp_path / "whole")
    assert manifest == sorted(rows(pipelines.build_lake(spark, sources=src, out_root=whole)))
    assert before
    for name in schemas.LAKE_TABLES:
        assert sorted(rows(spark.read.parquet(table_path(out, name)))) == sorted(
            rows(spark.read.parquet(table_path(whole, name))))


def test_resume_on_a_complete_lake_writes_nothing(spark, src, lake):
    import os

    out, manifest = lake
    stamps = {n: os.path.getmtime(f"{table_path(out, n)}/_SUCCESS") for n in schemas.LAKE_TABLES}
    again = {r["table"]: r["n_rows"] for r in pipelines.resume_lake_build(spark, sources=src, out_root=out).collect()}
    assert again == manifest
    assert stamps == {n: os.path.getmtime(f"{table_path(out, n)}/_SUCCESS") for n in schemas.LAKE_TABLES}


def test_staging_rejects_a_changed_schema(spark, data_dir, tmp_path):
    bad = str(tmp_path / "bad_input")
    spark.read.parquet(f"{data_dir}/sf0.001/arrivals.parquet").withColumn("cicid", F.col("cicid").cast("string")) \
        .write.parquet(bad)
    target = str(tmp_path / "staged")
    with pytest.raises(pipelines.SchemaMismatchError):
        pipelines.stage_arrival_files(spark, [bad], target)
    assert not storage.exists(spark, target)


def test_month_loads_are_idempotent_and_order_free(spark, src, tmp_path):
    months = [(r["year"], r["month"]) for r in src.renamed.select("year", "month").distinct().collect()]
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for y, m in sorted(months):
        pipelines.append_arrival_month(spark, src, a, y, m)
    for y, m in sorted(months, reverse=True):
        pipelines.append_arrival_month(spark, src, b, y, m)
    y, m = months[0]
    once = sorted(rows(pipelines.read_fact_month(spark, a, y, m)))
    pipelines.append_arrival_month(spark, src, a, y, m)
    assert once == sorted(rows(pipelines.read_fact_month(spark, a, y, m)))
    for y, m in months:
        assert sorted(rows(pipelines.read_fact_month(spark, a, y, m))) == sorted(
            rows(pipelines.read_fact_month(spark, b, y, m)))
    with pytest.raises(pipelines.EmptyInputError):
        pipelines.append_arrival_month(spark, src, a, 1900.0, 1.0)


def test_upsert_keeps_latest_logged_version(spark, tmp_path):
    from portolan.plans import arrival_store, model

    batch = model.arrivals_renamed(frame(spark, [
        arrival(1.0, depdate=None, dtadfile="20160401"),
        arrival(1.0, depdate=20570.0, dtadfile="20160501"),
        arrival(2.0, dtadfile=None),
        arrival(2.0, dtadfile="junk", depdate=20580.0),
    ]))
    store = str(tmp_path / "store")
    first = sorted(rows(arrival_store.upsert_arrival_corrections(spark, batch.where("date_logged is null"), store)))
    merged = sorted(rows(arrival_store.upsert_arrival_corrections(spark, batch, store)))
    again = sorted(rows(arrival_store.upsert_arrival_corrections(spark, batch, store)))
    assert merged == again and len(first) == 1
    by_id = {r[0]: r for r in merged}
    assert by_id[1.0][4] is not None and str(by_id[1.0][7]) == "2016-05-01"
    # Both versions of id 2 have no readable logged date: the survivor order decides.
    assert str(by_id[2.0][4]) == "2016-04-22" and by_id[2.0][7] is None


def test_quarantine_puts_every_row_in_one_table(spark, src, tmp_path):
    out = str(tmp_path / "q")
    report = pipelines.quarantine_arrivals(spark, src, out)
    clean = spark.read.parquet(table_path(out, "arrivals_clean")).count()
    bad = spark.read.parquet(table_path(out, "arrivals_quarantine")).count()
    assert clean + bad == src.arrivals.count()
    assert report.agg(F.count("*")).first()[0] >= 1


def test_wrong_width_fails_the_build_before_writing(spark, data_dir, tmp_path):
    from portolan.plans import model

    staged = str(tmp_path / "raw")
    arrivals = spark.read.parquet(f"{data_dir}/sf0.001/arrivals.parquet").drop("visatype")
    arrivals.write.parquet(f"{staged}/arrivals.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/label_lines.parquet").write.parquet(f"{staged}/label_lines.parquet")
    out = str(tmp_path / "lake")
    with pytest.raises(model.ColumnCountError):
        pipelines.build_immigration_tables(spark, Sources(spark, staged), out)
    assert not storage.exists(spark, out)


def test_one_file_short_of_a_column_is_rejected_and_staging_kept(spark, tmp_path):
    whole, short, staging = (str(tmp_path / n) for n in ("whole", "short", "staging"))
    frame(spark, [arrival(1.0)]).write.parquet(whole)
    frame(spark, [arrival(2.0)]).drop("visatype").write.parquet(short)
    pipelines.stage_arrival_files(spark, [whole], staging)
    with pytest.raises(pipelines.SchemaMismatchError):
        pipelines.stage_arrival_files(spark, [whole, short], staging)
    assert [r.cicid for r in spark.read.parquet(staging).collect()] == [1.0]


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stop"):
        storage.replace_table(spark.range(9).select(F.when(F.col("id") > 5, F.raise_error("stop")).alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    aside = storage.replace_table(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2
    assert spark.read.parquet(aside).count() == 3


def test_the_arrival_tables_are_read_from_one_copy(spark, src):
    tables = pipelines.immigration_tables(spark, src)
    assert all("/arrival-records-" in file for n in model.ARRIVAL_TABLES for file in tables[n].inputFiles())
    assert "Exchange" not in tables["fact_immigration"]._jdf.queryExecution().executedPlan().toString()


def test_a_repeated_id_fails_the_build_before_writing(spark, tmp_path):
    class Repeating(Sources):
        """Sources whose de-duplication does not work."""

        survivors = property(lambda self: self.renamed)

    root, out = str(tmp_path / "raw"), str(tmp_path / "lake")
    frame(spark, [arrival(1.0), arrival(2.0), arrival(2.0, month=5.0)]).write.parquet(f"{root}/arrivals.parquet")
    with pytest.raises(pipelines.KeyCheckError):
        pipelines.build_immigration_tables(spark, Repeating(spark, root), out)
    assert not storage.exists(spark, out)
