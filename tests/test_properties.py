"""Decoders against brute-force Python versions over generated values."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portolan.functions import dates
from portolan.session import run_folder, shared_folder

EPOCH = dt.date(1960, 1, 1)


def brute_sas_date(x):
    if x is None or math.isnan(x) or not (-715509 <= x < 2936550):
        return None
    return EPOCH + dt.timedelta(days=math.floor(x))


@settings(max_examples=5, deadline=None)
@given(st.lists(
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
              st.floats(min_value=-715510, max_value=2936551), st.integers(-800000, 3000000).map(float)),
    min_size=50, max_size=200,
))
def test_sas_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(dates.sas_date("x")).collect()]
    assert got == [brute_sas_date(v) for v in values]


def brute_mmddyyyy(s):
    if s is None or len(s) != 8 or not s.isdigit():
        return None
    try:
        return dt.date(int(s[4:]), int(s[:2]), int(s[2:4]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789/DS", min_size=0, max_size=9),
                          st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.strftime("%m%d%Y"))),
                min_size=50, max_size=200))
def test_mmddyyyy_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dates.mmddyyyy_date(F.col("t"))).collect()]
    assert got == [brute_mmddyyyy(t) for t in texts]


def test_shared_folder_is_the_sessions_checkpoint_folder(spark):
    folder = shared_folder(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/"))
