import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from arrival_rows import arrival, frame
from conftest import rows
from portolan import cli, jobs, schemas
from portolan.plans import lake_sql
from portolan.sources.tables import MissingColumnsError


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "arrivals_by_country" in names and "build_lake" in names and len(names) > 60


def test_run_writes_a_job_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "by_month")
    assert cli.main(["run", "arrivals_by_month", "--root", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["month", "year", "number_of_arrivals"]


def test_kept_records_answer_without_raw_arrivals(spark, data_dir, tmp_path):
    raw, records, out = f"{data_dir}/sf0.001", str(tmp_path / "records"), str(tmp_path / "counts")
    assert cli.main(["keep-records", "--root", raw, "--out", records]) == 0
    labels_only = str(tmp_path / "labels")
    spark.read.parquet(f"{raw}/label_lines.parquet").write.parquet(f"{labels_only}/label_lines.parquet")
    for job in ("arrivals_by_country", "overstays", "dim_immigrants"):
        assert cli.main(["run", job, "--root", labels_only, "--records", records, "--out", out]) == 0
        want = getattr(jobs, job)(spark, raw)
        assert want.count() > 0 and sorted(rows(spark.read.parquet(out)), key=str) == sorted(rows(want), key=str)


def test_month_loads_take_months_to_load_again(spark, tmp_path):
    raw, fact = str(tmp_path / "raw"), str(tmp_path / "fact")
    frame(spark, [arrival(1.0), arrival(2.0, month=5.0)]).write.parquet(f"{raw}/arrivals.parquet")
    for extra in ([], ["--again", "2016-04"]):
        assert cli.main(["load-months", "--root", raw, "--fact", fact, *extra]) == 0
    assert spark.read.parquet(fact).count() == 2


def test_scheduled_load_and_sql_over_the_published_lake(spark, data_dir, tmp_path, capsys):
    raw, lake, store = f"{data_dir}/sf0.001", str(tmp_path / "published"), str(tmp_path / "store")
    load = ["scheduled-load", "--root", raw, "--store", store, "--quarantine", str(tmp_path / "aside")]
    assert cli.main(load) == 0
    first = capsys.readouterr().out
    assert cli.main(load) == 0 and capsys.readouterr().out == first and "n_inserted" in first
    assert cli.main(["publish-lake", "--root", raw, "--out", lake]) == 0
    out = str(tmp_path / "answer")
    assert cli.main(["sql", lake_sql.ARRIVALS_BY_COUNTRY_AND_AIRLINE, "--lake", lake, "--out", out]) == 0
    per_country = spark.read.parquet(out).groupBy("year", "month", "country").agg(F.sum("number_of_arrivals"))
    assert sorted(rows(per_country), key=str) == sorted(rows(jobs.arrivals_by_country_sql(spark, raw)), key=str)
    with pytest.raises(AnalysisException, match="dim_planets"):
        cli.main(["sql", "SELECT * FROM dim_planets", "--lake", lake])


def test_stages_csv_files_with_columns_in_any_order(spark, tmp_path):
    names = [n for n, _ in schemas.RAW_ARRIVAL_COLUMNS]
    one, two, out = tmp_path / "one.csv", tmp_path / "two.csv", str(tmp_path / "staged")
    one.write_text(",".join(["", *names]) + "\n0,1.0" + "," * 26 + ',"a, ""b""\n c"\n')
    two.write_text(",".join(["", *reversed(names)]) + '\n0," 07 "' + "," * 26 + ",NaN\n")
    assert cli.main(["stage-csv", "--files", str(one), str(two), "--out", out]) == 0
    staged = spark.read.parquet(out)
    assert [(f.name, f.dataType) for f in staged.schema] == [(f.name, f.dataType) for f in schemas.RAW_ARRIVAL_SCHEMA]
    assert {(str(r.cicid), r.visatype) for r in staged.collect()} == {("1.0", 'a, "b"\n c'), ("nan", " 07 ")}
    two.write_text(",".join(names) + "\n1.0d" + "," * 27 + "\n")
    with pytest.raises(Exception, match="cicid is not a number"):
        cli.main(["stage-csv", "--files", str(two), "--out", out])
    two.write_text(",".join(names[1:]) + "\n" + "," * 26 + "\n")
    with pytest.raises(MissingColumnsError, match="cicid"):
        cli.main(["stage-csv", "--files", str(one), str(two), "--out", out])
    assert spark.read.parquet(out).count() == 2
