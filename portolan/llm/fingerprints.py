"""Near-duplicate documents by SimHash fingerprints, found with pivot distance tables.

A text's fingerprint has 64 bits; similar texts differ in few of them.  Each
fingerprint's Hamming distances to a fixed set of reference fingerprints are
computed once.  Two fingerprints that differ in ``RADIUS`` bits are at most
``RADIUS`` further from, or nearer to, any reference, so the distances alone
tell which pairs can be near; only those are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from portolan.llm.components import connected_components
from portolan.llm.text import written
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3  # differing bits up to which fingerprints are linked

# The references are random fingerprints and, for each of them, one variant per
# block of bits with that block inverted.  A reference's distance less that of
# its variant depends on one block of the measured fingerprint only.
BLOCK_BITS = (13, 13, 13, 13, 12)
N_REFERENCES = 8
_FIRSTS = np.cumsum((0, *BLOCK_BITS[:-1]))
_BLOCKS = np.array([((1 << n) - 1) << int(at) for n, at in zip(BLOCK_BITS, _FIRSTS, strict=True)], dtype=np.uint64)
_RANDOM = np.random.default_rng(20_240_503)
_REFERENCES = _RANDOM.integers(0, 2**64, N_REFERENCES, dtype=np.uint64)
PIVOTS = np.concatenate([_REFERENCES, (_REFERENCES[:, None] ^ _BLOCKS).ravel()])
_FACTORS = _RANDOM.integers(0, 2**64, (len(BLOCK_BITS), N_REFERENCES), dtype=np.uint64) | np.uint64(1)

_PIECE = 1 << 20  # bytes of a text that are hashed at once
BLOCK = 2048  # fingerprints of one bucket that are compared with as many others in one task
_STRIP = 1 << 22  # pairs that are looked at at once


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """The hashes of a UTF-8 text's shingles, repeats included, a piece of the text at a time.

    Words are runs of bytes other than ASCII white space, with A-Z
    lower-cased.  A text of fewer words than a shingle has one hash for its
    whole sequence; one without words has none.
    """
    words: list[bytes] = []
    at = n_before = 0
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words += text[at:end].lower().split()
        at = end
        if len(words) >= SHINGLE_WORDS:
            shingles = map(b" ".join, zip(*[words[k:] for k in range(SHINGLE_WORDS)], strict=False))
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
            n_before += len(words) - SHINGLE_WORDS + 1
            words = words[1 - SHINGLE_WORDS :]
    if words and not n_before:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], dtype=np.uint64)


def fingerprint(text: bytes) -> int:
    """The 64 bits that are set in over half of a text's shingle hashes; 0 for a text without words."""
    n, counts = 0, np.zeros(64, dtype=np.int64)
    for hashes in shingle_hashes(text):
        for part in np.array_split(hashes, len(hashes) // 60_000 + 1):  # counts fit in 16 bits
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.uint16)
        n += len(hashes)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        found = np.array([fingerprint(t.as_py() or b"") for t in texts], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
        )


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row's ``text``, the bits as a signed number."""
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_fingerprints, "doc_id long, fingerprint long")


def pivot_distances(found: np.ndarray) -> np.ndarray:
    """Hamming distances of fingerprints to all ``PIVOTS``: one row per fingerprint."""
    return np.bitwise_count(found[:, None] ^ PIVOTS).astype(np.int8)


def bucket_keys(distances: np.ndarray) -> np.ndarray:
    """Keys of which fingerprints within ``RADIUS`` share at least one; one row per fingerprint.

    Three differing bits touch at most three of five blocks, so the distances
    within the other two are equal.  There is a key for every two blocks.
    """
    whole = distances[:, :N_REFERENCES].astype(np.int64)
    inverted = distances[:, N_REFERENCES:].reshape(-1, N_REFERENCES, len(BLOCK_BITS))
    within = (whole[:, :, None] - inverted + np.array(BLOCK_BITS)) // 2
    sums = (within.astype(np.uint64) * _FACTORS.T).sum(axis=1, dtype=np.uint64)
    kept = list(combinations(range(len(BLOCK_BITS)), len(BLOCK_BITS) - RADIUS))
    return np.stack([sums[:, list(c)].sum(axis=1, dtype=np.uint64) * np.uint64(16) + np.uint64(k) for k, c in enumerate(kept)], 1)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = bucket_keys(pivot_distances(batch.column("fingerprint").to_numpy().view(np.uint64))).view(np.int64)
        offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
        lists = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "fingerprint", "keys"])


def near_pairs(found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of fingerprints within ``RADIUS``, for some first members at a time.

    A pair is discarded if its distances to any pivot are too different;
    those that remain are compared themselves.
    """
    table = pivot_distances(found)
    step = max(1, _STRIP // max(1, len(found)))
    for low in range(0, len(found), step):
        one, two = np.nonzero(np.abs(table[low : low + step, None, 0] - table[None, :, 0]) <= RADIUS)
        one += low
        one, two = one[one < two], two[one < two]
        for column in table.T[1:]:
            alike = np.abs(column[one] - column[two]) <= RADIUS
            one, two = one[alike], two[alike]
        near = np.bitwise_count(found[one] ^ found[two]) <= RADIUS
        yield one[near], two[near]


def _joining_links(group: pa.Table) -> pa.Table:
    """Links between near fingerprints of one group: just enough to join those that belong together."""
    ids = group.column("id").to_numpy()
    labels, links = np.arange(len(ids)), []
    for one, two in near_pairs(group.column("fingerprint").to_numpy().view(np.uint64)):
        while len(one):
            for a, b in zip(one[:1024], two[:1024], strict=True):
                if labels[a] != labels[b]:
                    labels[labels == labels[b]] = labels[a]
                    links.append((ids[a], ids[b]))
            apart = labels[one] != labels[two]
            one, two = one[apart], two[apart]
    return pa.table({c: pa.array([x[k] for x in links], pa.int64()) for k, c in enumerate("ab")})


def _links(distinct: DataFrame) -> DataFrame:
    """``(a, b)`` that join the ids of near fingerprints; ``distinct`` has one row (``id``, ``fingerprint``) for each.

    Buckets are dealt into blocks of a bounded number of fingerprints, and
    each pair of blocks is compared as a whole in one task, so that a bucket
    of any size is compared completely.
    """
    keyed = distinct.mapInArrow(_keyed, "id long, fingerprint long, keys array<long>")
    members = written(keyed.select(F.explode("keys").alias("key"), "id", "fingerprint"), "fingerprints-members")
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = written(shared.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")), "fingerprints-buckets")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = members.join(small_side(blocks), "key").withColumn("own", own).withColumn("other", other)
    return written(
        placed.select("key", "id", "fingerprint", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .groupBy("key", "i", "j")
        .applyInArrow(_joining_links, "a long, b long"),
        "fingerprints-links",
    )


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` its ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``RADIUS``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links,
    itself included.  Texts without words, missing ones among them, have
    fingerprint zero and are linked like any other.  Equal fingerprints count
    as one until the end, so copies are never paired.  Rows that repeat a
    ``doc_id`` each follow their own text.  Rows without an id link nothing
    and have no ``component_id``.
    """
    marked = written(fingerprints(documents), "fingerprints")
    known = marked.where("doc_id is not null").groupBy("fingerprint")
    distinct = written(known.agg(F.min("doc_id").alias("id"), F.max("doc_id").alias("last")), "fingerprints-distinct")
    roots = small_side(connected_components(_links(distinct.select("id", "fingerprint"))))
    joined = distinct.join(roots, "id", "left").where("root is not null or id < last")
    groups = small_side(written(joined.select("fingerprint", F.coalesce("root", "id").alias("least")), "fingerprints-groups"))
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"),
    )


def near_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near fingerprints of the ``documents`` table under ``root``."""
    return fingerprint_groups(read_source(spark, root, "documents", ["doc_id", "text"]))
