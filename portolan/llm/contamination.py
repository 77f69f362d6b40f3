"""Benchmark items that occur in training documents.

Windows of a document as long as a benchmark item are reduced to SimHash
fingerprints.  Fingerprints are cut into one block more than the radius has
bits, so any two within the radius agree in a block; pairs that do are
compared by the weighted similarity of their five-word shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.text import let, run_hashes, written
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BITS = 64
RADIUS = 16  # windows at MIN_SIMILARITY differ in 9 bits on average, with a deviation of 3


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so layout and punctuation don't hide a match."""
    plain = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return let(plain, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " ")))


def shingles(word_list: Column) -> Column:
    """Hashes of all runs of five words by position; fewer words count as one run, none as no run."""
    return let(
        word_list,
        lambda w: F.when(F.size(w).between(1, SHINGLE_WORDS - 1), F.array(F.xxhash64(w))).otherwise(run_hashes(w, SHINGLE_WORDS)),
    )


def fingerprint(word_list: Column) -> Column:
    """The SimHash of a list of words: each bit as in most of the words' hashes."""
    return let(
        F.transform(word_list, lambda w: F.xxhash64(w)),
        lambda h: F.aggregate(
            F.transform(
                F.sequence(F.lit(0), F.lit(BITS - 1)),
                lambda b: F.when(
                    2 * F.size(F.filter(h, lambda x: F.getbit(x, b) == 1)) > F.size(h),
                    F.call_function("shiftleft", F.lit(1).cast("long"), b),
                ).otherwise(F.lit(0).cast("long")),
            ),
            F.lit(0).cast("long"),
            lambda total, bit: total.bitwiseOR(bit),
        ),
    )


def blocks(print_: Column) -> Column:
    """``RADIUS + 1`` numbered blocks of a fingerprint."""
    edges = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("no"),
                F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"),
            )
            for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
        ]
    )


def _items(benchmark: DataFrame) -> DataFrame:
    """One row per item: length, fingerprint and its shingles with their weights.

    A shingle weighs one divided by the number of items that have it, so the
    wording that items share, such as instructions, counts little.  What only a
    window has weighs as much as the item's shingles do on average.
    """
    items = written(
        benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
        .select(
            "item_id",
            F.size("words").alias("n_words"),
            fingerprint(F.col("words")).alias("print"),
            shingles(F.col("words")).alias("shingles"),
        )
        .where(F.size("shingles") > 0),
        "contamination-items",
    )
    single = items.select("item_id", "n_words", "print", F.explode(F.array_distinct("shingles")).alias("shingle"))
    weights = single.groupBy("shingle").agg((1 / F.countDistinct("item_id")).alias("weight"))
    return written(
        single.join(weights, "shingle")
        .groupBy("item_id", "n_words", "print")
        .agg(F.collect_list(F.struct("shingle", "weight")).alias("weighted"))
        .join(items.select("item_id", "n_words", "print", "shingles").distinct(), ["item_id", "n_words", "print"]),
        "contamination-weighted",
    )


def _windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Windows to compare, with fingerprint and shingles: ``doc_id``, ``start``, ``n_words``.

    A window that shares no shingle with any item has similarity 0.  So only
    windows that line up a shared shingle with its place in an item are
    fingerprinted, in the length of that item.
    """
    places = items.select("n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    hits = (
        documents.select("doc_id", F.posexplode(shingles(plain_words(F.col("text")))).alias("at", "shingle"))
        .join(small_side(places), "shingle")
        .select("doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "n_words")
        .distinct()
    )
    hits = written(hits, "contamination-hits")
    holders = small_side(hits.select("doc_id").distinct())
    texts = written(
        documents.select("doc_id", "text").join(holders, "doc_id", "left_semi").select("doc_id", plain_words(F.col("text")).alias("words")),
        "contamination-texts",
    )
    window = F.slice("words", F.col("start") + 1, F.col("n_words"))
    return written(
        hits.join(texts, "doc_id")
        .select("doc_id", "start", "n_words", window.alias("window"))
        .select(
            "doc_id",
            "start",
            "n_words",
            fingerprint(F.col("window")).alias("print"),
            F.array_distinct(shingles(F.col("window"))).alias("shingles"),
        ),
        "contamination-windows",
    )


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that match, with the best window.

    Columns ``doc_id``, ``item_id``, ``start`` (the window's first word),
    ``n_words``, ``distance`` (bits) and ``similarity``.  Items of fewer than
    five words can't be told from ordinary prose inside a text, so they match
    only documents that consist of them.  NULL and empty texts and rows without
    an id match nothing.  Among equally similar windows the first one counts.
    """
    items = _items(benchmark)
    windows = _windows(documents.where("doc_id is not null"), items)
    window_keys = windows.select("doc_id", "start", "n_words", "print", F.explode(blocks(F.col("print"))).alias("block"))
    item_keys = items.select("item_id", "n_words", F.col("print").alias("item_print"), F.explode(blocks(F.col("print"))).alias("block"))
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    near = (
        window_keys.join(small_side(item_keys), ["n_words", "block"])
        .withColumn("distance", distance)
        .where(F.col("distance") <= RADIUS)
        .select("doc_id", "start", "n_words", "print", "item_id", "distance")
        .distinct()
    )
    compared = near.join(windows, ["doc_id", "start", "n_words", "print"]).join(
        small_side(items.select("item_id", "n_words", "weighted")), ["item_id", "n_words"]
    )

    def total(pairs: Column) -> Column:
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x["weight"])

    mean_weight = total(F.col("weighted")) / F.size("weighted")
    shared = F.filter("weighted", lambda x: F.array_contains("shingles", x["shingle"]))
    return (
        compared.withColumn("shared", shared)
        .withColumn(
            "similarity",
            total(F.col("shared")) / (total(F.col("weighted")) + mean_weight * (F.size("shingles") - F.size("shared"))),
        )
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "n_words", "distance")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.distance", "best.similarity")
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table under ``root``."""
    documents = read_source(spark, root, "documents", ["doc_id", "text"])
    return contaminated(documents, read_source(spark, root, "benchmark", ["item_id", "text"]))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    matched = written(contaminated(documents, benchmark).select("doc_id").distinct(), "contamination-matched")
    return documents.join(small_side(matched), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
