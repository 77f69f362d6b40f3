"""Removal of boilerplate lines that many sites share.

A line is boilerplate if it stands on at least ``MIN_SITES`` sites and in at
least ``MIN_CONTEXTS`` different contexts.  A context is the nearest text
before and after the line that is not widespread itself, so passages of
several lines are judged like single lines, and short lines like long ones.
Documents that are mostly widespread text are copies or near copies of each
other.  They give no context: copies are for near-duplicate removal to settle.

The sites of every line are counted by HyperLogLog sketches, which merge on
their way through the shuffle.  Only lines whose estimate is too close to the
threshold are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.text import free_name, let, trimmed, written
from portolan.operators.joins import BROADCAST_ROW_LIMIT, small_side
from portolan.sources.tables import read_source

MIN_SITES = 10
MIN_CONTEXTS = 10
SKETCH_BITS = 10  # sketches of 1,024 registers, with a standard error of 3.3 %
MARGIN = 0.2  # estimates closer to the threshold, six standard errors, are settled exactly
MIN_WORDS = 3  # of lines that tell contexts apart; shorter ones, such as dates and counts, differ between copies

_LONG = rf"[^\x20\x09-\x0D](?:[^\x20\x09-\x0D]*[\x20\x09-\x0D]+[^\x20\x09-\x0D]+){{{MIN_WORDS - 1}}}"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hashes(text: Column) -> Column:
    """A hash of each line without its outer white space; NULL for short lines without a letter, such as rules and brackets."""
    return F.transform(_split(text), lambda x: F.when(x.rlike(r"\p{L}") | x.rlike(_LONG), F.xxhash64(trimmed(x))))


def line_table(documents: DataFrame, site: str) -> DataFrame:
    """``doc_id``, ``site`` and ``lines`` of each document: hash and length of its lines in order, and whether they are long."""
    text = F.col("text")
    lines = F.transform(
        F.arrays_zip(_line_hashes(text).alias("line"), _split(text).alias("text")),
        lambda x: F.struct(x["line"].alias("line"), F.length(trimmed(x["text"])).alias("size"), x["text"].rlike(_LONG).alias("long")),
    )
    return documents.select(
        "doc_id",
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.filter(lines, lambda x: x["line"].isNotNull()).alias("lines"),
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` hashes that stand on at least ``min_sites`` sites, however often a document or its rows repeat."""
    single = lines.select("site", F.explode("lines.line").alias("line"))
    sketches = single.groupBy("line").agg(F.hll_sketch_agg(F.xxhash64("site"), F.lit(SKETCH_BITS)).alias("sites"))
    estimates = sketches.select("line", F.hll_sketch_estimate("sites").alias("n_sites"))
    spread = written(estimates.where(F.col("n_sites") >= (1 - MARGIN) * min_sites), "lines-spread")
    certain = F.col("n_sites") > (1 + MARGIN) * min_sites
    exact = (
        single.join(small_side(spread.where(~certain).select("line")), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return written(spread.where(certain).select("line").union(exact.select("line")), "lines-widespread")


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``line`` and ``context`` of widespread lines in documents that are mostly text of their own."""
    for batch in batches:
        found = [np.empty((2, 0), dtype=np.int64)]
        for lines, wide in zip(batch.column("lines"), batch.column("widespread"), strict=True):
            line, size, long = (lines.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            shared = np.isin(line, wide.values.to_numpy(zero_copy_only=False))
            if 2 * size[shared].sum() > size.sum():
                continue
            own = ~shared & long.astype(bool)
            own = own if own.any() else ~shared
            places = np.arange(len(line))
            before = np.maximum.accumulate(np.where(own, places, -1))[shared]
            after = np.minimum.accumulate(np.where(own, places, len(line))[::-1])[::-1][shared]
            known = np.concatenate([line, [0]]).view(np.uint64)  # both ends of a document count as 0
            context = (known[before] * _MIX) ^ known[after]
            found.append(np.stack([line[shared], context.view(np.int64)]))
        both = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["line", "context"])


def boilerplate_lines(lines: DataFrame, held: DataFrame) -> DataFrame:
    """``line`` hashes of boilerplate; ``held`` has the widespread lines of each document."""
    own = _per_document(held, "_held_id", "widespread")
    contexts = (
        lines.join(own, F.col("doc_id").eqNullSafe(F.col("_held_id")))
        .select("lines", "widespread")
        .mapInArrow(_contexts, "line long, context long")
        .distinct()
    )
    return written(contexts.groupBy("line").count().where(f"count >= {MIN_CONTEXTS}").select("line"), "lines-boilerplate")


def _per_document(found: DataFrame, own_id: str, own: str) -> DataFrame:
    """The lines of ``found`` (``doc_id``, ``line``) as one array per document, broadcast if they are few."""
    grouped = found.groupBy(F.col("doc_id").alias(own_id)).agg(F.collect_set("line").alias(own))
    few = found.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    return F.broadcast(grouped) if few else grouped


def without_boilerplate(documents: DataFrame, site: str, removed: str) -> DataFrame:
    """``documents`` with boilerplate lines cut from ``text`` and their number in column ``removed``.

    Every other line stays as it is, in its order.  NULL texts stay NULL.
    Texts are joined only with the boilerplate hashes that their own document
    holds.
    """
    lines = written(line_table(documents, site), "lines-table")
    single = lines.select("doc_id", F.explode("lines.line").alias("line"))
    held = written(single.join(small_side(widespread_lines(lines)), "line", "left_semi").distinct(), "lines-held")
    found = written(held.join(small_side(boilerplate_lines(lines, held)), "line", "left_semi"), "lines-found")
    own_id, own = free_name(documents, "_found_id"), free_name(documents, "_found_lines")
    per_document = _per_document(found.select("doc_id", "line"), own_id, own)
    joined = documents.join(per_document, documents["doc_id"].eqNullSafe(per_document[own_id]), "left")
    text = F.col("text")
    kept = let(
        F.arrays_zip(_split(text).alias("text"), _line_hashes(text).alias("hash")),
        lambda pairs: F.filter(pairs, lambda x: ~F.coalesce(F.array_contains(F.col(own), x["hash"]), F.lit(False))),
    )
    cut = F.when(F.col(own).isNotNull(), kept)
    cut_name = free_name(documents, "_cut")
    return joined.withColumn(cut_name, cut).select(
        *[
            F.coalesce(F.array_join(F.col(cut_name)["text"], "\n"), text).alias("text") if c == "text" else F.col(f"`{c}`")
            for c in documents.columns
        ],
        F.coalesce(F.size(_split(text)) - F.size(F.col(cut_name)), F.lit(0)).cast("long").alias(removed),
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after boilerplate removal and the number of lines cut."""
    documents = read_source(spark, root, "documents", ["doc_id", "text", "source"])
    return without_boilerplate(documents, "source", "n_removed")


def cut_boilerplate(documents: DataFrame) -> DataFrame:
    """``documents`` without boilerplate lines; those left without a word by it go."""
    removed = free_name(documents, "_n_removed")
    cut = without_boilerplate(documents, "source", removed)
    left = (F.col(removed) == 0) | (trimmed(F.col("text")) != "")
    return cut.where(left).select(*[F.col(f"`{c}`") for c in documents.columns])
