"""Quality rules: text statistics and robust multivariate outliers.

Every document gets a vector of transformed text statistics.  Per language
and source, a minimum-covariance-determinant estimate describes the bulk of
the vectors; documents whose Mahalanobis distance from it is too large are
rejected, besides those that fail the base rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.text import free_name, let, run_hashes, trimmed, words, written
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source

REPEAT_WINDOW = 8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Dimensions of the vector, each with the smallest spread that counts: mean
# word length (log), symbols per word, shares of repeated lines and words.
SPREADS = [0.06, 0.05, 0.12, 0.12]
DIMENSIONS = range(len(SPREADS))

BULK = 0.75  # share of a group's documents that the estimate rests on
STARTS = 5  # estimates from random vectors that the search starts from, besides the median
DRAWN = len(SPREADS) + 1  # vectors that a random start rests on
FIRST_STEPS = 2  # concentration steps of every start; then the start of the smallest determinant goes on alone
SETTLED = 0.999  # the search ends when no group's determinant falls below this share of the one before
MIN_ROWS = 50  # smaller sources are judged together, by language
MIN_POOLED = 5 * len(SPREADS)  # with fewer documents than that, the base rules decide alone
MAX_DISTANCE = 5.0  # for four dimensions, one normal vector in 20,000 lies farther out


def repeat_words(word_list: Column) -> Column:
    """How many words lie in a window of eight that occurs twice or more in the list.

    Windows are compared by 64-bit hashes.  Texts without a repeated window,
    the usual case, are told by one distinct count; only the others are sorted.
    """
    size = REPEAT_WINDOW

    def covered(w: Column) -> Column:
        by_hash = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            by_hash,
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-size).alias("last")),
            lambda a, i: F.struct(
                (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")
            ),
            lambda a: a["n"],
        )

    return let(
        run_hashes(word_list, size),
        lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")
        ).otherwise(covered(w)),
    )


def text_statistics(text: Column) -> Column:
    """A struct of the statistics of one whole text; NULL counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_lines``, lines with a word;
    ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``.
    """
    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: trimmed(line) != "")
    symbols = F.length(content) - F.length(F.regexp_replace(content, r"[#*$%&|<>]", ""))
    return let(
        F.struct(words(text).alias("w"), lines.alias("l"), symbols.alias("s")),
        lambda x: F.struct(
            F.size(x["w"]).cast("bigint").alias("n_words"),
            F.length(F.array_join(x["w"], "")).cast("bigint").alias("word_chars"),
            x["s"].cast("bigint").alias("n_symbols"),
            F.size(x["l"]).cast("bigint").alias("n_lines"),
            (F.size(x["l"]) - F.size(F.array_distinct(x["l"]))).cast("bigint").alias("n_dup_lines"),
            repeat_words(x["w"]).alias("n_repeat_words"),
        ),
    )


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 20 words, or more than 30 % of them in repeated windows."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def feature_vector(stats: Column) -> Column:
    """The transformed statistics that are compared, as an array of doubles."""
    n_words = F.greatest(stats["n_words"], F.lit(1))
    return F.array(
        F.log(F.greatest(stats["word_chars"], F.lit(1)) / n_words),
        stats["n_symbols"] / n_words,
        stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
        stats["n_repeat_words"] / n_words,
    )


def _bulk_correction() -> float:
    """Factor that makes the covariance of the closest ``BULK`` of normal vectors unbiased."""

    def chi2(x: float, half_df: int) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half_df))

    half = len(SPREADS) // 2
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2(middle, half) < BULK else (low, middle)
    return BULK / chi2(low, half + 1)


def _estimate(means: list[Column], covariance: dict[tuple[int, int], Column], groups: DataFrame) -> DataFrame:
    """Per group and start ``mean``, ``root``, the Cholesky factor of the covariance by rows, and its ``determinant``."""
    df = groups.select("lang", "source", "start", F.array(*means).alias("mean"), *[
        (c + (SPREADS[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for (i, j), c in covariance.items()
    ])
    for i in DIMENSIONS:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
            root = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"r{j}{j}")
            df = df.withColumn(f"r{i}{j}", root)
    rows = [F.array(*[F.col(f"r{i}{j}") for j in range(i + 1)]) for i in DIMENSIONS]
    determinant = F.lit(1.0)
    for i in DIMENSIONS:
        determinant = determinant * F.col(f"r{i}{i}") * F.col(f"r{i}{i}")
    estimate = F.struct("mean", F.array(*rows).alias("root"), determinant.alias("determinant"))
    return df.select("lang", "source", "start", estimate.alias("estimate"))


def distance(vector: Column, estimate: Column) -> Column:
    """Mahalanobis distance of a vector from a group's estimate."""
    solved: list[Column] = []
    for i in DIMENSIONS:
        rest = vector[i] - estimate["mean"][i]
        for k in range(i):
            rest = rest - estimate["root"][i][k] * solved[k]
        solved.append(rest / estimate["root"][i][i])
    total = solved[0] * solved[0]
    for z in solved[1:]:
        total = total + z * z
    return F.sqrt(total)


def _named(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def _fit(rows: DataFrame, factor: float) -> DataFrame:
    """Estimates from the vectors ``v`` of each group and start; ``factor`` scales their covariance."""
    v = [F.col("v")[i] for i in DIMENSIONS]
    pairs = [(i, j) for i in DIMENSIONS for j in range(i + 1)]
    moments = rows.groupBy("lang", "source", "start").agg(
        *[F.avg(v[i]).alias(f"m{i}") for i in DIMENSIONS],
        *[(factor * (F.avg(v[i] * v[j]) - F.avg(v[i]) * F.avg(v[j]))).alias(f"s{i}{j}") for i, j in pairs],
    )
    return _estimate([F.col(f"m{i}") for i in DIMENSIONS], {(i, j): F.col(f"s{i}{j}") for i, j in pairs}, moments)


def _starts(data: DataFrame) -> DataFrame:
    """Estimates to start from: the median with the quartile spread, and small random draws."""
    draws = [
        F.struct(F.lit(start).alias("start"), F.min_by("v", F.xxhash64("v", F.lit(start * DRAWN + k))).alias("v"))
        for start in range(1, STARTS + 1)
        for k in range(DRAWN)
    ]
    quartiles = [F.percentile_approx(F.col("v")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in DIMENSIONS]
    groups = written(data.groupBy("lang", "source").agg(*quartiles, F.array(*draws).alias("draws")), "quality-draws")
    spread = {
        (i, j): F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(2.0)) if i == j else F.lit(0.0)
        for i in DIMENSIONS
        for j in range(i + 1)
    }
    median = _estimate([F.col(f"q{i}")[1] for i in DIMENSIONS], spread, groups.withColumn("start", F.lit(0)))
    drawn = groups.select("lang", "source", F.explode("draws").alias("d")).select("lang", "source", "d.start", "d.v")
    return written(median.union(_fit(drawn, 1.0)), "quality-start")


def _concentrated(data: DataFrame, fitted: DataFrame) -> DataFrame:
    """One concentration step of each start: estimates from the vectors that lie closest to the last ones."""
    side = small_side(fitted.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), "start", "estimate"))
    near = data.join(side, (data["lang"] == side["_l"]) & data["source"].eqNullSafe(side["_s"])).select(
        "lang", "source", "start", "v", distance(F.col("v"), F.col("estimate")).alias("d")
    )
    radius = near.groupBy("lang", "source", "start").agg(F.percentile_approx("d", BULK).alias("radius"))
    radius = small_side(written(radius, "quality-radius"))
    same = (near["lang"] == radius["lang"]) & near["source"].eqNullSafe(radius["source"]) & (near["start"] == radius["start"])
    closest = near.join(radius, same).where(F.col("d") <= F.col("radius"))
    return written(_fit(closest.select(near["lang"], near["source"], near["start"], "v"), _bulk_correction()), "quality-fit")


def _smallest(fitted: DataFrame) -> DataFrame:
    """Of each group's estimates the one with the smallest determinant."""
    best = F.min_by(F.struct("start", "estimate"), F.struct("estimate.determinant", "start"))
    return fitted.groupBy("lang", "source").agg(best.alias("best")).select("lang", "source", "best.start", "best.estimate")


def fit_estimates(stats: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per language and source.

    ``stats`` has ``lang``, ``source`` and ``stats``.  The search starts from
    the median and quartile spread of each dimension and from ``STARTS`` random
    draws of vectors.  A concentration step keeps the closest ``BULK`` of
    each group's documents and fits mean and covariance to them, which lowers
    the determinant.  The start with the smallest one goes on until it settles.

    All documents that pass the base rules count; every pass aggregates per
    group, so a group of any size is combined before the shuffle.  Sources with
    fewer than ``MIN_ROWS`` such documents share the estimate of source
    ``NULL`` in their language, if they have ``MIN_POOLED`` together.
    """
    passed = stats.where(~base_failed(F.col("stats.n_words"), F.col("stats.n_repeat_words"))).select(
        _named(F.col("lang")).alias("lang"),
        _named(F.col("source")).alias("own"),
        feature_vector(F.col("stats")).alias("v"),
    )
    sizes = written(passed.groupBy("lang", "own").agg(F.count(F.lit(1)).alias("n")), "quality-sizes")
    own = F.when(F.col("n") >= MIN_ROWS, F.col("own"))
    pooled = sizes.where(F.col("n") < MIN_ROWS).groupBy("lang").agg(F.sum("n").alias("pooled"))
    groups = (
        sizes.join(pooled, "lang", "left")
        .where((F.col("n") >= MIN_ROWS) | (F.col("pooled") >= MIN_POOLED))
        .select("lang", "own", own.alias("source"))
    )
    data = written(passed.join(small_side(written(groups, "quality-groups")), ["lang", "own"]).drop("own"), "quality-vectors")

    starts = _starts(data)
    for _ in range(FIRST_STEPS):
        starts = _concentrated(data, starts)
    best = written(_smallest(starts), "quality-best")
    while True:
        both = best.withColumn("step", F.lit(0)).union(_concentrated(data, best).withColumn("step", F.lit(1)))
        before, after = (F.max(F.when(F.col("step") == k, F.col("estimate.determinant"))) for k in (0, 1))
        falling = both.groupBy("lang", "source").agg((after < SETTLED * before).alias("falls")).where("falls")
        best = written(_smallest(both), "quality-best")
        if falling.isEmpty():
            return best.select("lang", "source", "estimate")


def judge(df: DataFrame, estimates: DataFrame, lang: Column, source: Column, stats: Column, verdict: str) -> DataFrame:
    """Add the struct ``verdict``: ``distance``, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and lies within
    ``MAX_DISTANCE`` of its group's estimate.  Where too few documents make up
    its group the distance is NULL and the base rules decide alone.
    """
    own = small_side(estimates.select(
        F.col("lang").alias("_own_lang"), F.col("source").alias("_own_source"), F.col("estimate").alias("_own_estimate")
    ).where(F.col("source").isNotNull()))
    pooled = small_side(estimates.where(F.col("source").isNull()).select(
        F.col("lang").alias("_pool_lang"), F.col("estimate").alias("_pool_estimate")
    ))
    joined = df.join(
        own, (_named(lang) == own["_own_lang"]) & (_named(source) == own["_own_source"]), "left"
    ).join(pooled, _named(lang) == pooled["_pool_lang"], "left")
    failed = base_failed(stats["n_words"], stats["n_repeat_words"])
    far = distance(feature_vector(stats), F.coalesce(own["_own_estimate"], pooled["_pool_estimate"]))
    return joined.select(
        *[df[f"`{c}`"] for c in df.columns],
        F.struct(
            far.alias("distance"),
            failed.alias("base_failed"),
            (~failed & F.coalesce(far <= MAX_DISTANCE, F.lit(True))).alias("kept"),
        ).alias(verdict),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document: its statistics, distance and whether it is kept.

    NULL and empty texts have no words and fail the base rules.  Repeated
    rows are judged alike, each on its own row.
    """
    documents = read_source(spark, root, "documents", ["doc_id", "text", "lang", "source"])
    stats = written(
        documents.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("stats")),
        "quality-statistics",
    )
    judged = judge(stats, fit_estimates(stats), F.col("lang"), F.col("source"), F.col("stats"), "verdict")
    return judged.select(
        "doc_id",
        *[f"stats.{c}" for c in STATISTICS],
        "verdict.base_failed",
        "verdict.kept",
        "verdict.distance",
        "lang",
        "source",
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the quality rules, columns unchanged.

    Documents are written once with their statistics beside them, so these are
    computed once and texts are never shuffled.
    """
    own, verdict = free_name(documents, "_stats"), free_name(documents, "_verdict")
    known = written(documents.withColumn(own, text_statistics(documents["text"])), "quality-statistics")
    fitted = fit_estimates(known.select("lang", "source", F.col(own).alias("stats")))
    judged = judge(known, fitted, F.col("lang"), F.col("source"), F.col(own), verdict)
    return judged.where(F.col(f"{verdict}.kept")).select(*[F.col(f"`{c}`") for c in documents.columns])
