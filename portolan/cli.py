"""Command line for running the jobs, e.g. under ``spark-submit``.

    spark-submit portolan/cli.py run arrivals_by_country --root s3a://raw --out s3a://reports/by_country
    spark-submit portolan/cli.py keep-records --root s3a://raw --out s3a://lake-records
    spark-submit portolan/cli.py run overstays --root s3a://raw --records s3a://lake-records
    spark-submit portolan/cli.py build-lake --root s3a://raw --out s3a://lake [--overwrite]
    spark-submit portolan/cli.py build-lake-from-files --arrivals s3a://in/arrivals --labels s3a://in/labels.txt
        --demographics s3a://in/cities.csv --airports s3a://in/airports.csv --temperatures s3a://in/temps.csv --out s3a://lake
    spark-submit portolan/cli.py resume-lake --root s3a://raw --out s3a://lake
    spark-submit portolan/cli.py load-months --root s3a://raw --fact s3a://fact [--again 2016-04 ...]
    spark-submit portolan/cli.py stage-csv --files s3a://in/2016-04.csv s3a://in/2016-05.csv --out s3a://raw/arrivals.parquet
    spark-submit portolan/cli.py scheduled-load --root s3a://raw --store s3a://arrivals --quarantine s3a://quarantine
    spark-submit portolan/cli.py publish-lake --root s3a://raw --out s3a://published [--keep 2]
    spark-submit portolan/cli.py sql "SELECT visatype, count(*) FROM fact_immigration GROUP BY 1" --lake s3a://lake
    spark-submit portolan/cli.py refresh-dashboard --lake s3a://lake --out s3a://reports/dashboard
    spark-submit portolan/cli.py audit --lake s3a://lake
    spark-submit portolan/cli.py list

``run`` writes the job's result as Parquet to ``--out`` (replacing it) or,
without ``--out``, shows its first rows.  ``--lake`` takes the folder of a
built lake, or of published versions, of which the newest is read.  The session comes from the
environment (``spark-submit`` settings); set ``spark.checkpoint.dir`` to a
shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys


DELIVERED = ("arrivals", "labels", "demographics", "airports", "temperatures")


def _job_names() -> list[str]:
    from portolan import jobs

    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _month(text: str) -> tuple[float, float]:
    year, month = text.split("-")
    return float(year), float(month)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="portolan", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a source root")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the raw sources as <name>.parquet")
    run.add_argument("--records", help="answer from the arrivals that keep-records wrote here, not from raw ones")
    run.add_argument("--out", help="write the result here as Parquet (replaced if present)")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    keep = sub.add_parser("keep-records", help="write the de-duplicated arrivals for later runs of analyses")
    keep.add_argument("--root", required=True)
    keep.add_argument("--out", required=True)
    build = sub.add_parser("build-lake", help="build the ten-table lake")
    build.add_argument("--root", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--overwrite", action="store_true")
    files = sub.add_parser("build-lake-from-files", help="build the lake from CSV, text and Parquet files as delivered")
    for source in DELIVERED:
        files.add_argument(f"--{source}", required=True)
    files.add_argument("--out", required=True)
    files.add_argument("--overwrite", action="store_true")
    resume = sub.add_parser("resume-lake", help="finish an interrupted lake build")
    resume.add_argument("--root", required=True)
    resume.add_argument("--out", required=True)
    months = sub.add_parser("load-months", help="load the delivery months that a fact table lacks")
    months.add_argument("--root", required=True)
    months.add_argument("--fact", required=True, help="fact table partitioned by year and month")
    months.add_argument("--again", nargs="*", type=_month, default=[], metavar="YYYY-MM", help="months to load again")
    csv = sub.add_parser("stage-csv", help="stage arrival records delivered as CSV exports")
    csv.add_argument("--files", required=True, nargs="+", help="files or folders")
    csv.add_argument("--out", required=True)
    load = sub.add_parser("scheduled-load", help="check new deliveries, merge them and refresh the dashboard")
    load.add_argument("--root", required=True)
    load.add_argument("--store", required=True, help="stored arrival records, made by the first load")
    load.add_argument("--quarantine", required=True, help="folder for rows that fail a rule")
    publish = sub.add_parser("publish-lake", help="build the lake as a new version that readers switch to at once")
    publish.add_argument("--root", required=True)
    publish.add_argument("--out", required=True)
    publish.add_argument("--keep", type=int, default=2, help="versions that stay")
    sql = sub.add_parser("sql", help="answer a SQL statement over a written lake")
    sql.add_argument("statement")
    sql.add_argument("--lake", required=True)
    sql.add_argument("--out", help="write the result here as Parquet (replaced if present)")
    sql.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    dash = sub.add_parser("refresh-dashboard", help="write the dashboard table from a written lake")
    dash.add_argument("--lake", required=True)
    dash.add_argument("--out", required=True)
    audit = sub.add_parser("audit", help="audit a written lake")
    audit.add_argument("--lake", required=True)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0

    from pyspark.sql import SparkSession

    from portolan import jobs
    from portolan.plans import arrival_store, dashboard, lake_sql, pipelines
    from portolan.plans.context import DeliveredSources, KeptSources, Sources
    from portolan.sources.storage import replace_table
    from portolan.sources.versions import Versions

    spark = SparkSession.builder.appName(f"portolan {args.command}").getOrCreate()
    if getattr(args, "lake", None) and Versions(spark, args.lake).numbers():
        args.lake = pipelines.published_lake(spark, args.lake)

    def give(result) -> None:
        if args.out:
            replace_table(result, args.out)
        else:
            result.show(args.show, truncate=False)

    if args.command == "run":
        if args.job not in _job_names():
            parser.error(f"unknown job {args.job!r}; see 'list'")
        source = KeptSources(spark, args.root, args.records) if args.records else args.root
        give(getattr(jobs, args.job)(spark, source))
    elif args.command == "sql":
        give(lake_sql.lake_sql(spark, args.lake, args.statement))
    elif args.command == "stage-csv":
        pipelines.stage_arrivals_csv(spark, args.files, args.out)
    elif args.command == "scheduled-load":
        report = arrival_store.ArrivalStore(spark, args.store).load(Sources(spark, args.root), args.quarantine)
        report.show(report.count())
    elif args.command == "publish-lake":
        pipelines.publish_lake(spark, Sources(spark, args.root), args.out, args.keep)
        pipelines.published_versions(spark, args.out, args.keep).show(args.keep * 10)
    elif args.command == "keep-records":
        pipelines.keep_arrival_records(spark, Sources(spark, args.root), args.out)
    elif args.command in ("build-lake", "build-lake-from-files"):
        if args.command == "build-lake":
            sources = Sources(spark, args.root)
        else:
            sources = DeliveredSources(spark, **{name: getattr(args, name) for name in DELIVERED})
        mode = "overwrite" if args.overwrite else "errorifexists"
        pipelines.build_lake(spark, sources=sources, out_root=args.out, mode=mode).show()
    elif args.command == "resume-lake":
        pipelines.resume_lake_build(spark, sources=Sources(spark, args.root), out_root=args.out).show()
    elif args.command == "load-months":
        report = pipelines.load_arrival_months(spark, Sources(spark, args.root), args.fact, args.again)
        report.show(report.count())
    elif args.command == "refresh-dashboard":
        dashboard.refresh_dashboard(spark, args.lake, args.out)
    elif args.command == "audit":
        pipelines.audit_lake(spark, args.lake).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
