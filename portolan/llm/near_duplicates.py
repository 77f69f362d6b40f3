"""Near-duplicate documents: MinHash with banding, verification and components.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of at least a given percentage.  Many universal hash minima per
text, cut into bands, bring similar texts into common buckets; signatures and
then the full shingle sets confirm each link; connected components join what
is linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.components import connected_components
from portolan.llm.text import written
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source

SHINGLE_WORDS = 5
MIN_PERCENT = 85  # of groups that are reported: 100 * intersection >= MIN_PERCENT * union
REMOVAL_PERCENT = 80  # of groups of which one text is kept

BAND_ROWS = 5
MISSED = 1e-5  # how often a pair right at the similarity asked for may share no band
DEVIATIONS = 6  # signatures may agree in so many standard deviations fewer places than expected

_SEED = np.random.default_rng(20_240_501)
_BYTE = _SEED.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _SEED.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK = 1 << 20
BLOCK = 512  # texts of one bucket that are compared with as many others in one task

SIGNATURES = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"
)


class Search(NamedTuple):
    """A search for pairs of at least ``percent`` % similarity.

    ``bands`` is their number in a signature; pairs whose signatures agree in
    fewer than ``agreement`` places are not compared in full.
    """

    percent: int
    bands: int
    agreement: int


def search_for(percent: int) -> Search:
    """The search that misses hardly any pair of ``percent`` % similarity, which is below 100."""
    alike = percent / 100
    bands = math.ceil(math.log(MISSED) / math.log1p(-(alike**BAND_ROWS)))
    places = bands * BAND_ROWS
    return Search(percent, bands, max(0, math.floor(places * alike - DEVIATIONS * math.sqrt(places * alike * (1 - alike)))))


@lru_cache(maxsize=8)
def _hash_functions(n: int) -> list[tuple[np.uint64, np.uint64]]:
    """Factor and shift of ``n`` hash functions, the same in every process."""
    factors, shifts = np.random.default_rng(20_240_502).integers(0, 2**64, (2, n), dtype=np.uint64)
    return list(zip(factors | np.uint64(1), shifts, strict=True))


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each UTF-8 text.

    Words are runs of bytes other than ASCII white space, compared without
    regard to the case of A-Z.  A text of fewer words than a shingle has one
    hash for its whole sequence; one without words has none.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, stops = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    word = _mixed((sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
    padded = np.concatenate([word, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    runs = sum(padded[k : k + len(word)] * _PLACE[k] for k in range(SHINGLE_WORDS))
    runs = _mixed(np.asarray(runs, dtype=np.uint64))
    out, first = [], 0
    for last in np.searchsorted(starts, ends):
        n = last - first
        if n >= SHINGLE_WORDS:
            out.append(np.unique(runs[first : last - SHINGLE_WORDS + 1]))
        else:
            whole = (word[first:last] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)
            out.append(_mixed(np.full(min(n, 1), whole, dtype=np.uint64)))
        first = last
    return out


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """``texts`` in runs of about a megabyte, which bounds the memory used at once."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= _CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def minima(sets: list[np.ndarray], n: int) -> np.ndarray:
    """The minima of ``n`` hash functions over non-empty sets: one row per set, one column per function."""
    values = np.concatenate(sets)
    firsts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), n), dtype=np.uint64)
    scratch = np.empty_like(values)
    for k, (factor, shift) in enumerate(_hash_functions(n)):
        np.multiply(values, factor, out=scratch)
        np.add(scratch, shift, out=scratch)
        np.minimum.reduceat(scratch, firsts, out=out[:, k])
    return out


def _bytes_of(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _sign(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(0), 0
        for texts in _chunks(_bytes_of(batch.column(1))):
            sets = shingle_sets(texts)
            full = [k for k, s in enumerate(sets) if len(s)]
            bands: list = [[] for _ in sets]
            digests: list = [None] * len(sets)
            signatures: list = [None] * len(sets)
            if full:
                least = minima([sets[k] for k in full], n_bands * BAND_ROWS)
                rows = least.reshape(len(full), n_bands, BAND_ROWS)
                place = _mixed(np.arange(1, n_bands + 1, dtype=np.uint64))
                keys = _mixed((_mixed(rows) * _PLACE[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + place)
                short = (least >> np.uint64(48)).astype(np.uint16)
                for i, k in enumerate(full):
                    bands[k] = keys[i].view(np.int64)
                    signatures[k] = short[i].tobytes()
                    both = [_mixed(sets[k] + c).sum(dtype=np.uint64) for c in _PLACE[:2]]
                    digests[k] = np.array([len(sets[k]), *both], dtype=np.uint64).tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(at, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "bands", "signature"],
            )
            at += len(texts)


def signatures(documents: DataFrame, n_bands: int) -> DataFrame:
    """Set size, set digest, band keys and signature of each row's ``text``."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _sign(batches, n_bands), SIGNATURES)


def _agree(batches: Iterator[pa.RecordBatch], agreement: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in enough places."""
    for batch in batches:
        if batch.num_rows:
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(batch.num_rows, -1)
                for c in ("signature_a", "signature_b")
            )
            near = pa.array((one == two).sum(axis=1) >= agreement)
            yield batch.select(["a", "b"]).filter(near)


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough; pairs of one ``a`` come in a row."""
    known, own = None, np.empty(0)
    for batch in batches:
        keep = []
        for one, two in zip(_bytes_of(batch.column("text_a")), _bytes_of(batch.column("text_b")), strict=True):
            if one != known:
                known, own = one, shingle_sets([one])[0]
            other = shingle_sets([two])[0]
            common = len(np.intersect1d(own, other, assume_unique=True))
            union = len(own) + len(other) - common
            keep.append(common > 0 and 100 * common >= percent * union)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, signed: DataFrame, documents: DataFrame, search: Search) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are linked, confirmed on whole texts."""

    def side(c: str) -> DataFrame:
        return signed.select(
            F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("signature").alias(f"signature_{c}")
        )

    def text(c: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))

    near = written(
        pairs.join(side("b"), "b")
        .join(side("a"), "a")
        .where(100 * F.least("n_a", "n_b") >= search.percent * F.greatest("n_a", "n_b"))
        .select("a", "b", "signature_a", "signature_b")
        .mapInArrow(lambda batches: _agree(batches, search.agreement), "a long, b long"),
        "near-duplicates-pairs",
    )
    wanted = small_side(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = written(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "near-duplicates-texts")
    return written(
        near.join(text("b"), "b")
        .join(text("a"), "a")
        .mapInArrow(lambda batches: _linked(batches, search.percent), "a long, b long"),
        "near-duplicates-links",
    )


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in _chunks(_bytes_of(batch.column("text"))):
            sets = pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), sets], names=["id", "shingles"])
            at += len(texts)


def similar(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> np.ndarray:
    """Which pairs of non-empty shingle sets are similar enough, from exact intersection sizes."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    step = 4096
    for low in range(0, len(values), step):
        first, last = np.searchsorted(place, [low, low + step])
        has = np.zeros((len(sets), step), dtype=np.float32)
        has[owner[first:last], place[first:last] - low] = 1
        common += (has @ has.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _joining_links(group: pa.Table, percent: int) -> pa.Table:
    """Links between the members of two blocks that join different components, one for each joining."""
    ids, labels = (group.column(c).to_numpy().copy() for c in ("id", "root"))
    near = similar([np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()], percent)
    links = []
    for k in range(len(ids)):
        others = np.flatnonzero(near[k] & (labels != labels[k]))
        for label, first in zip(*np.unique(labels[others], return_index=True), strict=True):
            links.append((ids[k], ids[others[first]]))
            labels[labels == label] = labels[k]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _links_in_blocks(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links across components among the ``members`` (``key``, ``id``, ``root``) of each bucket.

    Buckets are dealt into blocks of a bounded number of texts, and each pair
    of blocks is compared as a whole in one task, so a bucket of any size is
    compared completely while only links that join components are returned.
    """
    wanted = small_side(members.select(F.col("id").alias("doc_id")).distinct())
    sets = written(
        documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(_set_rows, "id long, shingles binary"),
        "near-duplicates-sets",
    )
    blocks = written(members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "near-duplicates-blocks")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = members.join(small_side(blocks), "key").withColumn("block", own)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return written(
        placed.withColumn("other", other)
        .select("key", "id", "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(sets.where("length(shingles) > 0"), "id")
        .groupBy("key", "i", "j")
        .applyInArrow(lambda group: _joining_links(group, percent), "a long, b long"),
        "near-duplicates-links",
    )


def _links(signed: DataFrame, documents: DataFrame, search: Search) -> DataFrame | None:
    """``(id, root)`` of linked texts, given one row of ``signed`` per distinct shingle set.

    First every bucket's members are compared with its smallest one, which
    settles most buckets at a cost in proportion to their size.  Those whose
    members still belong to different components are compared completely.
    """
    keys = signed.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = written(shared.select("key", "low"), "near-duplicates-keys")
    members = written(keys.join(small_side(shared), "key"), "near-duplicates-members")
    if members.isEmpty():
        return None
    pairs = members.where("id > low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()
    links = _verified(pairs, signed, documents, search)
    roots = small_side(connected_components(links))
    rest = members.where("id > low").select("key", "id").join(roots, "id", "left")
    rest = written(rest.withColumn("root", F.coalesce("root", "id")), "near-duplicates-rest")
    mixed = rest.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    mixed = small_side(written(mixed.select("key"), "near-duplicates-keys"))
    rest = written(rest.join(mixed, "key", "left_semi"), "near-duplicates-rest")
    return connected_components(links.unionByName(_links_in_blocks(rest, documents, search.percent)))


def near_duplicate_groups(documents: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """For each row of ``documents`` its ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts of at least ``percent`` % similarity are linked.
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included; ``kept`` marks the document that has it.  Texts with equal
    shingle sets count as one text until the end, so copies are never paired.
    Texts without words are linked with nothing.  Rows that repeat a
    ``doc_id`` are one document; rows without an id are linked with nothing
    and kept.
    """
    search = search_for(percent)
    signed = written(signatures(documents, search.bands), "near-duplicates-signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    copies = written(
        known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")),
        "near-duplicates-copies",
    )
    several = small_side(copies.where("first < last").select("digest", "first"))
    flagged = known.join(several, "digest", "left")
    distinct = written(
        flagged.where("first is null or first = doc_id").select("doc_id", "n_shingles", "bands", "signature"),
        "near-duplicates-distinct",
    )
    components = _links(distinct, documents, search)
    grouped = signed.select("doc_id", "n_shingles", "digest").join(several, "digest", "left")
    grouped = grouped.withColumn("id", F.coalesce("first", "doc_id"))
    if components is not None:
        grouped = grouped.join(small_side(components), "id", "left")
    else:
        grouped = grouped.withColumn("root", F.lit(None).cast("long"))
    component = F.coalesce("root", "id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table under ``root``."""
    return near_duplicate_groups(read_source(spark, root, "documents", ["doc_id", "text"]))


def keep_one_each(documents: DataFrame, percent: int = REMOVAL_PERCENT) -> DataFrame:
    """``documents`` with one row for each near-duplicate group, columns unchanged.

    Groups are of texts linked from ``percent`` % similarity.
    Rows that repeat a ``doc_id`` are one document and leave one row; rows
    without an id all stay.
    """
    groups = written(near_duplicate_groups(documents, percent), "near-duplicates-groups")
    copies = groups.where("not kept").select("doc_id")
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = written(repeated, "near-duplicates-repeated")
    aside = small_side(written(copies.unionByName(repeated).distinct(), "near-duplicates-aside"))
    single = documents.join(aside, "doc_id", "left_anti")
    first = documents.join(small_side(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    columns = [F.col(f"`{c}`") for c in documents.columns]
    return single.select(columns).unionByName(first.select(columns))
