"""Laws that tie the results together, and regressions of behaviours fixed on purpose."""

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from conftest import rows
from portolan import jobs, schemas
from portolan.plans import analytics, pipelines
from portolan.plans.context import Sources
from portolan.sources import storage
from portolan.sources.tables import table_path


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_country_counts_sum_to_the_fact_and_sql_drops_only_nulls(spark, root):
    by_country = rows(jobs.arrivals_by_country(spark, root))
    n_fact = jobs.fact_immigration(spark, root).count()
    assert sum(r[3] for r in by_country) == n_fact
    known = [r for r in by_country if r[2] is not None]
    assert diff_rows(known, rows(jobs.arrivals_by_country_sql(spark, root))) == []


def test_results_do_not_depend_on_partitioning(spark, root):
    a = Sources(spark, root)
    b = Sources(spark, root)
    b.__dict__["arrivals_file"] = b.arrivals_file.repartition(13, "i94port")
    assert diff_rows(rows(analytics.arrivals_by_country(a.survivors, a.country_codes)),
                     rows(analytics.arrivals_by_country(b.survivors, b.country_codes))) == []
    assert diff_rows(rows(a.dim_immigrants), rows(b.dim_immigrants)) == []


def test_dimension_ids_run_from_one_without_gaps(spark, root):
    ids = jobs.dim_flight_details(spark, root).agg(F.min("id"), F.max("id"), F.count("id")).first()
    assert (ids[0], ids[1]) == (1, ids[2])


def test_build_takes_keyword_roots_only(spark, root, tmp_path):
    with pytest.raises(TypeError):
        pipelines.build_lake(spark, Sources(spark, root), str(tmp_path))


def test_existing_target_stops_the_build_before_any_write(spark, data_dir, tmp_path):
    out = str(tmp_path / "lake")
    spark.createDataFrame([(1,)], "x int").write.parquet(table_path(out, "dim_temperature"))
    with pytest.raises(pipelines.TargetExistsError):
        pipelines.build_lake(spark, sources=Sources(spark, f"{data_dir}/sf0.001"), out_root=out)
    assert storage.child_folders(spark, out) == ["dim_temperature.parquet"]


def test_temperature_table_is_written_under_its_own_name(spark, data_dir, tmp_path):
    out = str(tmp_path / "lake")
    pipelines.build_temperature_table(spark, Sources(spark, f"{data_dir}/sf0.001"), out)
    assert storage.child_folders(spark, out) == ["dim_temperature.parquet"]
    assert [f.name for f in spark.read.parquet(table_path(out, "dim_temperature")).schema] == \
        schemas.TEMPERATURE_COLUMNS
