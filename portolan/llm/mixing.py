"""Mixing sources to target weights.

Sources form a tree: domain, language, source.  A token budget is handed
down the tree by weight.  What a node can't use goes to its siblings, and to
its parent's siblings only when they are full too.  Each source then gives
whole passes over its documents and a prefix of one more, in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.text import free_name, words, written
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source

# Weights among siblings by path; a node without one has the weight 1.
WEIGHTS = {
    "crawl": 0.3,
    "curated": 0.7,
    **{f"{domain}/{lang}": w for domain in ("crawl", "curated") for lang, w in {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}.items()},
}
CRAWLS = ["src0"]
MAX_EPOCHS = 4  # passes over a source beyond which repeated text adds little
BUDGET_SHARE = 1.0  # of the tokens that there are
SEED = 17
DOCUMENTS_PER_SLICE = 4096


def leaf_path(lang: Column, source: Column) -> Column:
    """``domain/lang/source``; NULL names count as ``unknown``.

    A slash inside a name is written ``%2F`` and a percent sign ``%25``, so
    that joined paths of different leaves stay different.
    """

    def name(value: Column) -> Column:
        escaped = F.replace(F.replace(value, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
        return F.coalesce(escaped, F.lit("unknown"))

    domain = F.when(source.isin(CRAWLS), "crawl").otherwise("curated")
    return F.array(domain, name(lang), name(source))


def _shared_out(nodes: DataFrame) -> DataFrame:
    """Add ``budget`` to the children of each ``parent`` (``given``, ``capacity``, ``weight``).

    Children get tokens in proportion to their weights until they are full.
    In the order in which they fill up, the level that is left for the rest
    rises while children fill and falls after, so its maximum is the level
    that shares out everything.
    """
    order = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "path")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        nodes.withColumn("level", (F.col("given") - before) / rest)
        .withColumn("level", F.max("level").over(Window.partitionBy("parent")))
        .withColumn("budget", F.least("capacity", F.col("level") * F.col("weight")))
        .drop("level")
    )


def leaf_budgets(leaves: DataFrame, weights: dict[str, float], budget_share: float, max_epochs: int) -> DataFrame:
    """``path`` and token ``budget`` of each leaf of ``leaves`` (``path`` array, ``tokens``).

    Nodes of weight 0 get nothing.  If all sources together can't fill the
    budget, each gives all it may.
    """
    depth = 3
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])

    def node(k: int) -> Column:
        return F.array_join(F.slice("path", 1, k), "/")

    def weight(k: int) -> Column:
        return F.coalesce(F.try_element_at(known, node(k)), F.lit(1.0))

    usable = F.lit(True)
    for k in range(1, depth + 1):
        usable = usable & (weight(k) > 0)
    capacity = F.when(usable, F.col("tokens") * F.lit(float(max_epochs))).otherwise(0.0)
    able = written(leaves.withColumn("capacity", capacity), "mixing-leaves")
    budgets = able.agg(
        F.lit("").alias("path"), F.least(F.sum("capacity"), budget_share * F.sum("tokens")).alias("budget")
    )
    able = able.where("capacity > 0")
    for k in range(1, depth + 1):
        nodes = able.groupBy(node(k).alias("path"), (node(k - 1) if k > 1 else F.lit("")).alias("parent"), weight(k).alias("weight")).agg(
            F.sum("capacity").alias("capacity")
        )
        parents = budgets.select(F.col("path").alias("parent"), F.col("budget").alias("given"))
        budgets = written(_shared_out(nodes.join(parents, "parent")).select("path", "budget"), "mixing-budgets")
    return budgets


def _draw(doc_id: Column, epoch: Column, seed: int) -> Column:
    """A uniform number in [0, 1) that orders a source's documents in one epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, doc_id), 11) / F.lit(float(1 << 53))


def leaf_plans(tokens: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """``path``, whole ``epochs`` and the draw ``cutoff`` up to which one more epoch is used.

    ``tokens`` has ``path``, ``doc_id`` and ``tokens``.  Each leaf's draws are
    cut into slices of a few thousand documents; running sums over the slices
    tell which one the budget ends in, and only its documents are put in
    order.  So the largest leaf needs no larger task than any other.
    """
    totals = tokens.groupBy("path").agg(F.sum("tokens").alias("supply"), F.count(F.lit(1)).alias("n"))
    plans = written(
        totals.join(budgets, "path")
        .where("supply > 0")
        .withColumn("epochs", F.floor(F.col("budget") / F.col("supply") + 1e-9))
        .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("supply"), F.lit(0.0)))
        .withColumn("slices", F.ceil(F.col("n") / DOCUMENTS_PER_SLICE)),
        "mixing-plans",
    )
    drawn = (
        tokens.join(small_side(plans.select("path", "epochs", "slices", "rest")), "path")
        .withColumn("draw", _draw(F.col("doc_id"), F.col("epochs"), seed))
        .withColumn("slice", F.floor(F.col("draw") * F.col("slices")))
    )
    in_order = Window.partitionBy("path").orderBy("slice")
    edges = written(
        drawn.groupBy("path", "slice", "rest")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("upto", F.sum("tokens").over(in_order))
        .withColumn("before", F.col("upto") - F.col("tokens"))
        .where("before <= rest and upto > rest"),
        "mixing-edges",
    )
    inner = Window.partitionBy("path").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cutoffs = (
        drawn.join(small_side(edges.select("path", "slice", "before")), ["path", "slice"])
        .withColumn("total", F.col("before") + F.sum("tokens").over(inner))
        .groupBy("path")
        .agg(F.min(F.when(F.col("total") > F.col("rest"), F.col("draw"))).alias("cutoff"))
    )
    return written(
        plans.select("path", "epochs").join(cutoffs, "path", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(1.0))),
        "mixing-cutoffs",
    )


def mixed(
    documents: DataFrame,
    repeats: str,
    weights: dict[str, float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The documents of the mixture, each with how often it is to be used in column ``repeats``.

    The last, partial epoch of a source ends before the document that would
    exceed its budget.  Tokens are words between ASCII white space.  Documents
    without any, and those that the mixture leaves out, have no row.  Rows
    that repeat a ``doc_id`` are drawn together.
    """
    tokens = written(
        documents.select(
            F.array_join(leaf_path(F.col("lang"), F.col("source")), "/").alias("path"),
            leaf_path(F.col("lang"), F.col("source")).alias("names"),
            F.col("doc_id"),
            F.size(words(F.col("text"))).cast("long").alias("tokens"),
        ).where("tokens > 0"),
        "mixing-tokens",
    )
    leaves = tokens.groupBy(F.col("names").alias("path")).agg(F.sum("tokens").alias("tokens"))
    plans = leaf_plans(tokens.drop("names"), leaf_budgets(leaves, weights, budget_share, max_epochs), seed)
    own = {c: free_name(documents, f"_plan_{c}") for c in ("path", "epochs", "cutoff")}
    side = small_side(plans.select(*[F.col(c).alias(name) for c, name in own.items()]))
    path = F.array_join(leaf_path(documents["lang"], documents["source"]), "/")
    epochs = F.col(own["epochs"])
    more = (_draw(documents["doc_id"], epochs, seed) < F.col(own["cutoff"])).cast("long")
    return (
        documents.where(F.coalesce(documents["text"], F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
        .join(side, path == side[own["path"]])
        .select(*[F.col(f"`{c}`") for c in documents.columns], (epochs + more).alias(repeats))
        .where(F.col(repeats) > 0)
    )


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """The production mixture of the ``documents`` table: ids, names and repeats."""
    documents = read_source(spark, root, "documents", ["doc_id", "text", "lang", "source"])
    return mixed(documents, "repeats").select("doc_id", "lang", "source", "repeats")
