"""Reading delivered SAS data files (SAS7BDAT or SAS transport) in parallel.

Spark has no built-in SAS reader.  The files are listed on the driver (file
names only), spread one file per partition, and each task decodes its file
in chunks with pandas' SAS reader inside ``mapInPandas``, so no file is ever
loaded whole and the files are read side by side.  Output rows take a
declared schema: columns are matched by name, numbers become doubles (SAS
date-formatted columns go back to day counts since 1960-01-01), and SAS
missing values, numeric or blank text, become NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructType

from portolan import schemas

# Rows of a file that a task holds at a time. Decoded text is Python objects, so a row takes some KB.
CHUNK_ROWS = 10_000


class SasSchemaError(ValueError):
    """A SAS file lacks a column of the declared schema."""


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files matching ``pattern``; only names are read, never contents."""
    listing = spark.read.format("binaryFile").load(pattern).select("path")
    return sorted(r["path"] for r in listing.collect())


def _open(path: str):
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return open(parsed.path, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _conform(chunk, schema: StructType, path: str):
    import pandas as pd

    missing = [f.name for f in schema.fields if f.name not in chunk.columns]
    if missing:
        raise SasSchemaError(f"{path} lacks columns {missing}")
    out = {}
    for field in schema.fields:
        col = chunk[field.name]
        if isinstance(field.dataType, DoubleType):
            if pd.api.types.is_datetime64_any_dtype(col):
                col = (col - pd.Timestamp("1960-01-01")) / pd.Timedelta(days=1)
            out[field.name] = pd.to_numeric(col, errors="coerce").astype("float64")
        elif isinstance(field.dataType, StringType):
            out[field.name] = col.map(_text_or_none).astype(object)
        else:
            out[field.name] = col
    return pd.DataFrame(out)


def _text_or_none(v):
    """SAS text as str; blank text, SAS's missing value, becomes None."""
    if isinstance(v, bytes):
        v = v.decode("latin-1")
    if not isinstance(v, str) or v.strip() == "":
        return None
    return v


def decoded_chunks(
    path: str, schema: StructType, sas_format: str, chunk_rows: int = CHUNK_ROWS, encoding: str = "latin-1"
) -> Iterator:
    """The rows of one file under ``schema``, as frames of at most ``chunk_rows`` rows."""
    import pandas as pd

    with _open(path) as handle:
        for chunk in pd.read_sas(handle, format=sas_format, chunksize=chunk_rows, encoding=encoding):
            yield _conform(chunk, schema, path)


def read_sas_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType = schemas.RAW_ARRIVAL_SCHEMA,
    sas_format: str = "sas7bdat",
    chunk_rows: int = CHUNK_ROWS,
    encoding: str = "latin-1",
) -> DataFrame:
    """Rows of every SAS file matching ``pattern`` under ``schema``.

    ``sas_format`` is ``sas7bdat`` or ``xport``.  Each file is one task and
    is decoded ``chunk_rows`` rows at a time, which bounds a task's memory.
    """
    paths = list_files(spark, pattern)
    if not paths:
        return spark.createDataFrame([], schema)
    files = spark.sparkContext.parallelize(paths, len(paths)).map(lambda p: (p,)).toDF("path string")

    def decode(batches: Iterator) -> Iterator:
        for batch in batches:
            for path in batch["path"]:
                yield from decoded_chunks(path, schema, sas_format, chunk_rows, encoding)

    return files.mapInPandas(decode, schema)
