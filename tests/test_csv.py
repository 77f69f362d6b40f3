import pandas as pd

from portolan.sources.csv import read_csv, read_csv_drop_index


def test_pandas_export_with_index_reads_back(spark, tmp_path):
    # Made-up rows with separators, quotes and missing values inside fields.
    frame = pd.DataFrame(
        {"cicid": [1.0, 2.5, None], "fltno": ['A,B', 'say "hi"', None], "visatype": ["B2", "", "WT"]}
    )
    path = tmp_path / "export.csv"
    frame.to_csv(path)
    df = read_csv_drop_index(spark, str(path), required=["cicid", "fltno", "visatype"])
    assert df.columns == ["cicid", "fltno", "visatype"]
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("1.0", "A,B", "B2")
    assert got[1][:2] == ("2.5", 'say "hi"')
    assert got[2] == (None, None, "WT")


def test_semicolon_source_selects_columns_by_name(spark, tmp_path):
    path = tmp_path / "demo.csv"
    path.write_text("Race;City;Count\nAsian;Anchorage;12\n")
    df = read_csv(spark, str(path), sep=";", required=["City", "Count"])
    assert [tuple(r) for r in df.collect()] == [("Anchorage", "12")]


def test_line_breaks_and_outer_blanks_survive(spark, tmp_path):
    # Made-up fields with a line break and blanks at both ends.
    path = tmp_path / "odd.csv"
    path.write_text('a,b\n" x ","one\ntwo"\n3,4\n')
    assert [tuple(r) for r in read_csv(spark, str(path)).collect()] == [(" x ", "one\ntwo"), ("3", "4")]
