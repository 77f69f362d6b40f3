"""Sources read from the files they are delivered in; all contents are made up for the tests."""

import pytest

from arrival_rows import arrival, frame
from conftest import rows
from portolan import schemas
from portolan.plans import pipelines
from portolan.plans.context import DeliveredSources
from portolan.sources import delivered, storage
from portolan.sources.tables import MissingColumnsError, table_path

LABELS = "value ctrycd\r\n 101 = 'ALBANIA'\r\n;\r\n\r\nvalue $portcd\r\n 'AAA' = 'OLD PORT, NY'\r\n;\r\n"
AIRPORTS = ",".join(schemas.AIRPORT_COLUMNS) + '\nK1,heliport," Zürich ""Pad""\nNorth ",,NA,US,US-NY,Old Port,,"",,"-1, 2"\n'


@pytest.fixture
def files(spark, tmp_path):
    frame(spark, [arrival(1.0), arrival(2.0)]).write.parquet(str(tmp_path / "arrivals"))
    headings = list(reversed(delivered.DEMOGRAPHIC_HEADINGS))
    texts = {
        "labels": LABELS,
        "demographics": ";".join(headings) + "\n" + ";".join(h.lower() for h in headings) + "\n",
        "airports": AIRPORTS,
        "temperatures": ",".join(schemas.TEMPERATURE_COLUMNS) + "\n2000-01-01,1.5,0.1,Old Port,Usa,1N,2W\n",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    return {n: str(tmp_path / n) for n in ("arrivals", *texts)}


def test_label_lines_are_numbered_in_order(spark, files):
    got = rows(delivered.label_lines(spark, files["labels"]).orderBy("line_no"))
    assert got[:2] == [(0, "value ctrycd"), (1, " 101 = 'ALBANIA'")]
    assert got[3] == (3, "") and len(got) == 7


def test_columns_are_taken_by_heading(spark, files):
    row = delivered.demographics(spark, files["demographics"]).first()
    assert row.asDict()["city_name"] == "city" and row["race_count"] == "count"


def test_blanks_breaks_and_empty_texts_survive(spark, files):
    row = delivered.airports(spark, files["airports"]).first()
    assert row["name"] == ' Zürich "Pad"\nNorth '
    assert row["gps_code"] is None and row["iata_code"] == ""


def test_lake_is_built_from_the_files(spark, files, tmp_path):
    out = str(tmp_path / "lake")
    got = dict(rows(pipelines.build_lake(spark, sources=DeliveredSources(spark, **files), out_root=out)))
    assert got == dict.fromkeys(schemas.LAKE_TABLES, 1) | dict.fromkeys(schemas.LAKE_TABLES[:3], 2)
    assert rows(spark.read.parquet(table_path(out, "dim_cities"))) == [(1, "AAA", "OLD PORT", "NY")]


def test_a_missing_heading_fails_before_any_write(spark, files, tmp_path):
    (tmp_path / "temperatures").write_text("dt,City\n2000-01-01,Old Port\n")
    out = str(tmp_path / "lake")
    with pytest.raises(MissingColumnsError):
        pipelines.build_lake(spark, sources=DeliveredSources(spark, **files), out_root=out)
    assert not storage.exists(spark, out)
