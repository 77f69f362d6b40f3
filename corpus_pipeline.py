"""From raw documents to a training mixture, in stages that are written one by one.

Low-quality documents go, boilerplate lines are cut, one document of each
near-duplicate group stays, documents that hold benchmark items go, and the
rest is mixed to target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.llm import contamination, lines, mixing, near_duplicates, quality
from portolan.llm.text import written
from portolan.sources.tables import read_parquet, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def line_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines."""
    return lines.cut_boilerplate(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_one_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return contamination.drop_contaminated(docs, read_parquet(spark, table_path(sf_dir, "benchmark")))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mixture, each with how often it is to be used."""
    return mixing.mixed(docs, "repeats")


STAGES = [
    ("quality rules", quality_rules),
    ("line removal", line_removal),
    ("near-duplicate removal", near_duplicate_removal),
    ("decontamination", decontamination),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; each result is written before the next stage."""
    docs = read_parquet(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
