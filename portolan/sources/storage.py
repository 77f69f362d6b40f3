"""Folder-level facts about a lake on any Hadoop file system.

Listing folders and testing for Spark's ``_SUCCESS`` commit marker are
metadata calls on the driver, made through the session's Hadoop file-system
client so that every scheme Spark can write (local, HDFS, S3A, ABFS) works.
No data passes through here.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
COMPRESSION = "zstd"  # of written tables, which take about half the room that Spark's default needs
OPEN_FILES = 32  # footers that are read at the same time


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing file or folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def replace_table(df: DataFrame, path: str) -> str | None:
    """Write ``df`` as Parquet at ``path``; what stood there is set aside, not deleted.

    The new table is written beside the old one and takes its place only when
    it is complete, so a job that fails leaves the old table as it was, and
    ``df`` may read the table that it replaces.  Returns where the old table
    is now: a hidden sibling folder, for its owner to keep or delete.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    tag = uuid.uuid4().hex
    fresh, aside = f"{parent}/_new-{name}-{tag}", f"{parent}/_previous-{name}-{tag}"
    df.write.option("compression", COMPRESSION).parquet(fresh)
    fs, target = _fs_and_path(spark, path)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    had = fs.exists(target)
    if had and not fs.rename(target, path_of(aside)):
        raise OSError(f"could not set {path} aside")
    if not fs.rename(path_of(fresh), target):
        if had:
            fs.rename(path_of(aside), target)
        raise OSError(f"could not move {fresh} to {path}")
    return aside if had else None


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file as text."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that appears complete or not at all; fails if ``path`` exists."""
    gateway = spark.sparkContext._gateway
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parent, _, name = path.rpartition("/")
    fs, draft = _fs_and_path(spark, f"{parent}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    target = fs.makeQualified(hadoop.Path(path))
    context = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), target, gateway.new_array(getattr(hadoop, "Options$Rename"), 0))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files at or below ``path``, hidden ones excluded."""
    fs, p = _fs_and_path(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        file = found.next().getPath()
        below = file.toString()[len(fs.makeQualified(p).toString()) :].split("/")
        if not any(part.startswith(("_", ".")) for part in below if part):
            files.append(file.toString())
    return sorted(files)


def first_lines(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """The first line of each text file; many files are opened at a time."""
    jvm = spark.sparkContext._jvm

    def line(file: str) -> str:
        fs, p = _fs_and_path(spark, file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    with ThreadPoolExecutor(OPEN_FILES) as pool:
        return dict(zip(files, pool.map(line, files), strict=True))


def file_schemas(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """The different schemas among Parquet ``files``, as text, each with the first file that has it.

    Only footers are read, many at a time and without a Spark job.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def schema(file: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(file)
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    found: dict[str, str] = {}
    with ThreadPoolExecutor(OPEN_FILES) as pool:
        for file, text in zip(files, pool.map(schema, files), strict=True):
            found.setdefault(text, file)
    return found


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into folder ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def child_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root``, hidden ones (``_``, ``.``) excluded."""
    fs, p = _fs_and_path(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in folder ``path``, hidden ones excluded; none if there is no folder."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of partition ``column`` that have a ``column=value`` folder directly under ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return values
