"""Filtering operators on documents with further columns named like those that the operators work with."""

import pytest
from corpus_rows import ODD, documents, prose
from pyspark.sql import functions as F

from portolan.llm import contamination, lines, mixing, near_duplicates, quality

NAMES = (
    "a b id root key line site own company hash path tokens names epochs cutoff plan stats verdict estimate distance"
    " kept words shingles start n_words print item_id first last digest bands component_id count host _own_lang"
    " _found_id _found_lines _cut _plan_path _stats _verdict _n_removed level draw slice"
).split()


def _contaminated(df):
    items = df.sparkSession.createDataFrame([(1, prose(3, 30))], "item_id long, text string")
    return contamination.drop_contaminated(df, items)


@pytest.mark.parametrize(
    "operator",
    [quality.keep_good, lines.cut_boilerplate, near_duplicates.keep_one_each, _contaminated, lambda df: mixing.mixed(df, "repeats")],
    ids=["quality", "lines", "near duplicates", "contamination", "mixing"],
)
def test_further_columns_pass_through(spark, operator):
    rows = [(k, prose(k, 40 + k), "en", f"s{k % 3}") for k in range(30)]
    df = documents(spark, rows + ODD)
    df = df.select("*", *[F.concat(F.lit(f"{name} "), F.coalesce("doc_id", F.lit(-1))).alias(name) for name in NAMES])
    got = operator(df)
    assert got.columns[: len(df.columns)] == df.columns
    found = got.collect()
    assert len(found) > 20
    for row in found:
        doc_id = -1 if row["doc_id"] is None else row["doc_id"]
        assert all(row[name] == f"{name} {doc_id}" for name in NAMES)
