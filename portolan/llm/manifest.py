"""A Merkle manifest of a corpus: one digest for all documents and a proof for each.

Every document is a leaf.  Within a language, leaves stand in order of their
ids; every ``ARITY`` consecutive nodes become one node, level by level, until
one is left, and the languages' last nodes are joined in the same way.  Lag
and lead windows give each node its siblings, so that a document can later be
checked against the root with nothing but its own proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.positions import row_positions
from portolan.llm.text import ascii_lower, written
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source

ARITY = 8
LEVELS = 3  # levels that are joined within one window
CHUNK = ARITY**LEVELS  # nodes whose subtree one window spans
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]  # of a leaf, in order
TAMPERED_SHARE = 3  # one document in so many is altered to show that proofs tell
SMALL_ROWS = 20_000  # rows of at most about 2 KB that may be broadcast

PATH = "array<struct<before:string,after:string>>"


def sha256(*parts: Column) -> Column:
    """The digest, in lower-case hex, of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf(text: Column) -> Column:
    """A document's digest, with ``text`` as its text.

    Each field is its length in UTF-8 bytes, a colon and its value, or ``-``
    if it is missing, so no two different documents give the same input.
    """

    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return sha256(*[field(text if c == "text" else F.col(c)) for c in FIELDS])


def leaves(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``leaf`` and, where a document is tampered with, the ``altered`` leaf.

    Tampering lower-cases the text of a fixed share of the documents, chosen
    by a checksum of their ids.
    """
    chosen = F.crc32(F.col("doc_id").cast("string")) % TAMPERED_SHARE == 0
    return documents.select(
        F.col("doc_id").cast("long"),
        "lang",
        leaf(F.col("text")).alias("leaf"),
        F.when(chosen, leaf(ascii_lower(F.col("text")))).alias("altered"),
    )


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``chunk``, ``path``, their siblings on up to ``LEVELS`` levels, and ``top``.

    ``nodes`` has the columns ``tree``, ``position`` (from 0 in the tree),
    ``n`` (nodes in the tree) and ``digest``.  A node of a higher level stands
    on the row of its first descendant; there its siblings are a fixed number
    of rows before and after.  ``top`` is the chunk's digest, on its first row.
    """
    position, last = F.col("position"), F.col("n") - 1
    within = Window.partitionBy("tree", "chunk").orderBy("position")
    found = nodes.withColumn("chunk", F.expr(f"position div {CHUNK}")).withColumn("top", F.col("digest"))
    for level in range(LEVELS):
        step = ARITY**level
        place = F.floor(position / step)
        slot = place % ARITY
        run = F.least(F.lit(ARITY), F.floor(last / step) + 1 - (place - slot))  # nodes joined with this one
        before = [F.when(slot >= k, F.lag("top", k * step).over(within)) for k in range(ARITY - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("top", k * step).over(within)) for k in range(1, ARITY)]
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        joined = F.col("n") > step  # else the tree has ended in one node
        found = found.withColumn(f"level{level}", F.when(joined & (position % step == 0), siblings))
        parent = sha256(F.col(f"level{level}.before"), F.col("top"), F.col(f"level{level}.after"))
        first = position % (step * ARITY) == 0
        found = found.withColumn("top", F.when(first, F.when(joined, parent).otherwise(F.col("top"))))
    ancestors = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = F.array(*[F.last(f"level{level}", ignorenulls=True).over(ancestors) for level in range(LEVELS)])
    found = found.withColumn("path", F.filter(path, lambda x: x.isNotNull()).cast(PATH))
    return found.drop(*[f"level{level}" for level in range(LEVELS)])


def merkle_trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with their ``path`` of siblings to the root, and ``(tree, digest)``, the roots.

    ``nodes`` is as for :func:`_climbed`.  Chunks are joined level by level in
    one window each; what is left of them, a node in ``CHUNK``, goes the same
    way again.
    """
    climbed = _climbed(nodes)
    tops = written(
        climbed.where(F.col("position") % CHUNK == 0).select(
            "tree", F.col("chunk").alias("position"), F.ceil(F.col("n") / CHUNK).alias("n"), F.col("top").alias("digest")
        ),
        "manifest-tops",
    )
    if tops.where("n > 1").isEmpty():
        return climbed.drop("chunk", "top"), tops.select("tree", "digest")
    above, roots = merkle_trees(tops)
    above = above.select("tree", F.col("position").alias("chunk"), F.col("path").alias("_above"))
    whole = climbed.join(above, ["tree", "chunk"]).withColumn("path", F.concat("path", "_above"))
    return whole.drop("chunk", "top", "_above"), roots


def folded(start: Column, path: Column) -> Column:
    """The root that ``start`` leads to with the siblings of ``path``."""
    return F.aggregate(path, start, lambda node, level: sha256(level["before"], node, level["after"]))


def manifest(documents: DataFrame) -> DataFrame:
    """One row per document: its ``leaf``, ``subroot``, ``root``, proof digest and whether it is verified.

    ``subroot`` is the root of the document's language and ``root`` that of
    the corpus.  ``proof_sha256`` is the digest of all siblings on the way to
    the root, and ``folded_root`` what the siblings and the document, tampered
    with or not, give; ``verified`` tells whether that is ``root``.

    Documents without a language are a language of their own, in front.
    Documents without an id come first in their language and are not tampered
    with; rows that repeat an id stand in the order of their leaves.  An empty
    table has an empty manifest.
    """
    stored = written(leaves(documents).withColumn("tie", F.monotonically_increasing_id()), "manifest-leaves")
    order = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "leaf", "tie")]
    in_order = written(stored.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie"), "manifest-ordered")
    placed = row_positions(in_order)
    langs = written(
        placed.groupBy(F.col("lang").alias("own")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("n")),
        "manifest-languages",
    )
    nodes = placed.join(small_side(langs), F.col("lang").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("position"), "n", F.col("leaf").alias("digest"), "doc_id", "altered"
    )
    within, subroots = merkle_trees(nodes)
    place = F.row_number().over(Window.orderBy("tree")) - 1  # one row per language
    tops = subroots.select(
        F.lit(0).alias("tree"), place.cast("long").alias("position"), F.lit(langs.count()).alias("n"), "digest",
        F.col("tree").alias("lang_tree"),
    )
    across, roots = merkle_trees(written(tops, "manifest-subroots"))
    joining = across.crossJoin(F.broadcast(roots.select(F.col("digest").alias("root")))).select(
        F.col("lang_tree").alias("tree"), F.col("path").alias("_above"), F.col("digest").alias("subroot"), "root"
    )
    proofs = within.join(small_side(written(joining, "manifest-joining"), SMALL_ROWS), "tree")
    proofs = proofs.withColumn("path", F.concat("path", "_above"))
    siblings = F.flatten(F.transform("path", lambda level: F.array(level["before"], level["after"])))
    return proofs.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def corpus_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the ``documents`` table under ``root``."""
    return manifest(read_source(spark, root, "documents", FIELDS))
