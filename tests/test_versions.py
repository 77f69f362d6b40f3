"""Published versions of data: what readers see, what stays, and what a failed writer leaves."""

import pytest

from arrival_rows import arrival, frame
from conftest import rows
from portolan.plans import pipelines
from portolan.plans.context import Sources
from portolan.sources import storage
from portolan.sources.tables import table_path
from portolan.sources.versions import PublishedMeanwhileError, Versions


def _folders(state):
    return {state["data"]}


def _publish(versions, spark, value):
    before, folder = versions.current(), versions.new_folder()
    spark.createDataFrame([(value,)], "x int").write.parquet(versions.path(folder))
    return versions.publish({"data": folder}, before)


def test_newest_version_is_current_and_old_ones_go(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "data"))
    assert versions.current() is None and versions.newest(2) == []
    first, second, third = (_publish(versions, spark, k) for k in range(3))
    assert [v.number for v in versions.newest(2)] == [2, 3] and versions.current() == third
    assert versions.retire(2, _folders) == []
    there = set(storage.child_folders(spark, versions.root))
    assert there == {second.state["data"], third.state["data"]} and first.state["data"] not in there
    assert rows(spark.read.parquet(versions.path(versions.current().state["data"]))) == [(2,)]


def test_folders_of_earlier_runs_are_named_not_removed(spark, tmp_path):
    root = str(tmp_path / "data")
    old = _publish(Versions(spark, root), spark, 1)
    later = Versions(spark, root)
    _publish(later, spark, 2)
    left = later.retire(1, _folders)
    assert left == [later.path(old.state["data"])] and storage.exists(spark, left[0])


def test_second_of_two_writers_fails(spark, tmp_path):
    one, two = (Versions(spark, str(tmp_path / "data")) for _ in range(2))
    before = one.current()
    one.publish({"data": "a"}, before)
    with pytest.raises(PublishedMeanwhileError):
        two.publish({"data": "b"}, before)
    assert two.current().state == {"data": "a"}


def test_failed_build_leaves_the_current_lake(spark, data_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    sources = Sources(spark, f"{data_dir}/sf0.001")
    pipelines.publish_lake(spark, sources, root)
    current = pipelines.published_lake(spark, root)
    monkeypatch.setitem(pipelines._GROUP_BUILDERS, "airport", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        pipelines.publish_lake(spark, sources, root)
    assert pipelines.published_lake(spark, root) == current
    assert rows(pipelines.audit_lake(spark, current).groupBy("schema_ok").count()) == [(True, 10)]
    with pytest.raises(pipelines.EmptyInputError):
        pipelines.published_lake(spark, str(tmp_path / "none"))


def test_one_file_of_another_schema_is_found(spark, tmp_path):
    path = table_path(str(tmp_path / "lake"), "airports_stats")
    good = spark.createDataFrame([("a", "1", "x")] * 40, "ident string, elevation_ft string, coordinates string")
    good.repartition(40).write.parquet(path)
    assert {r["table"]: r["schema_ok"] for r in pipelines.audit_lake(spark, str(tmp_path / "lake"), False).collect()}["airports_stats"]
    spark.createDataFrame([("a", 1, "x")], "ident string, elevation_ft int, coordinates string").write.mode("append").parquet(path)
    for _ in range(3):
        checked = {r["table"]: r["schema_ok"] for r in pipelines.audit_lake(spark, str(tmp_path / "lake"), False).collect()}
        assert checked["airports_stats"] is False
    report = pipelines.lake_schema_check(spark, str(tmp_path / "lake")).where("table = 'airports_stats' and not passed")
    assert [r["actual_type"] for r in report.collect()] == ["int"]


def test_staging_names_the_wrong_file(spark, tmp_path):
    folder = str(tmp_path / "in")
    frame(spark, [arrival(float(k)) for k in range(6)]).repartition(6).write.parquet(folder)
    frame(spark, [arrival(9.0)]).drop("visatype").write.parquet(f"{folder}-short")
    with pytest.raises(pipelines.SchemaMismatchError, match="in-short"):
        pipelines.stage_arrival_files(spark, [folder, f"{folder}-short"], str(tmp_path / "staged"))
    assert not storage.exists(spark, str(tmp_path / "staged"))
