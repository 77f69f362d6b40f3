"""Date decoding as native Spark expressions (no Python per row).

SAS stores dates as day counts from 1960-01-01; the arrival files also carry
``yyyyMMdd`` and ``MMddyyyy`` texts.  Every decoder turns anything that is not
a valid date into NULL instead of failing, so one bad record never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions.columns import as_column

# Day counts that land inside 0001-01-01 .. 9999-12-31 when added to 1960-01-01.
SAS_DAY_MIN = -715509
SAS_DAY_LIMIT = 2936550
SAS_EPOCH = "1960-01-01"


def sas_date(days) -> Column:
    """1960-01-01 plus ``floor(days)`` days; NULL for NULL, NaN or out of range."""
    x = as_column(days).cast("double")
    in_range = (x >= F.lit(float(SAS_DAY_MIN))) & (x < F.lit(float(SAS_DAY_LIMIT)))
    return F.when(
        in_range, F.date_add(F.lit(SAS_EPOCH).cast("date"), F.floor(x).cast("int"))
    )


def _digits_date(text, year_at: int, month_at: int, day_at: int) -> Column:
    """Read an 8-digit text as a date from fixed positions; NULL when not a calendar date."""
    s = as_column(text)
    dashed = F.concat_ws("-", F.substring(s, year_at, 4), F.substring(s, month_at, 2), F.substring(s, day_at, 2))
    return F.when(s.rlike(r"^[0-9]{8}$"), dashed.try_cast("date"))  # NULL for days such as 02-30


def yyyymmdd_date(text) -> Column:
    """Date from ``yyyyMMdd`` text, e.g. the day a record was logged."""
    return _digits_date(text, 1, 5, 7)


def mmddyyyy_date(text) -> Column:
    """Date from ``MMddyyyy`` text, e.g. the admitted-until date; ``D/S`` gives NULL."""
    return _digits_date(text, 5, 1, 3)


def iso_date(text) -> Column:
    """Date from ``yyyy-MM-dd`` text; NULL for anything else."""
    s = as_column(text)
    y = F.substring(s, 1, 4)
    m = F.substring(s, 6, 2)
    d = F.substring(s, 9, 2)
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        _digits_date(F.concat(y, m, d), 1, 5, 7),
    )


def iso_text(date) -> Column:
    """A date written as ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(as_column(date), "yyyy-MM-dd")
