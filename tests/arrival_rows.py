"""Small made-up arrival records for tests, in the 28-column delivered layout."""

from __future__ import annotations

from portolan import schemas

_NAMES = [n for n, _ in schemas.RAW_ARRIVAL_COLUMNS]


def arrival(cicid, year=2016.0, month=4.0, res=101.0, arrdate=20545.0, depdate=20566.0, **other):
    """One raw arrival row as a tuple; unspecified columns are NULL."""
    row = dict.fromkeys(_NAMES)
    row.update(cicid=cicid, i94yr=year, i94mon=month, i94res=res, i94cit=res, arrdate=arrdate,
               depdate=depdate, i94port="AAA", visatype="B2", count=1.0, i94visa=2.0, i94mode=1.0,
               admnnum=1.0)
    row.update(other)
    return tuple(row[n] for n in _NAMES)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_ARRIVAL_SCHEMA)
