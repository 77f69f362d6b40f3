"""SimHash fingerprints and their groups against plain computations over all pairs."""

import itertools
import re

import numpy as np
import pytest
from corpus_rows import ODD, documents, prose
from xxhash import xxh64_intdigest

from portolan.llm import fingerprints


def plain_fingerprint(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    parts = [words[k : k + 3] for k in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxh64_intdigest(" ".join(p), 42) for p in parts]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id reachable from each id over fingerprints at most three bits apart."""
    root = {i: i for i in prints}
    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def groups_of(df):
    return {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in df.collect()}


def test_fingerprints_and_groups_equal_a_plain_computation(spark):
    base = prose(1, 400)
    rows = [(10, base), (11, base.upper()), (12, base.replace(" ", "\t\n")), (13, base + " Ünïcode ÀB")]
    rows += [(20 + k, base.replace(" ", f" x{k} ", k)) for k in range(1, 12)]
    rows += [(40 + k, prose(k, 60)) for k in range(2, 12)]
    rows += [(70, "one two"), (71, "ONE  two"), (72, "two one"), (73, None), (74, ""), (75, " \n")]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    roots = plain_groups(prints)
    assert groups_of(fingerprints.fingerprint_groups(documents(spark, rows))) == {i: (prints[i], roots[i]) for i in prints}
    assert roots[75] == 73 and roots[11] == 10


@pytest.mark.parametrize("block", [4, 2048])
def test_links_join_what_belongs_together(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    draw = np.random.default_rng(7)
    prints = {}
    for start in draw.integers(0, 2**63, 12):
        value = int(start)
        for _ in range(15):  # chains whose ends are far apart
            for bit in draw.choice(64, draw.integers(1, 5), replace=False):
                value ^= 1 << int(bit)
            prints[len(prints)] = value
    signed = [(i, p - 2**64 if p >= 2**63 else p) for i, p in prints.items()]
    links = fingerprints._links(spark.createDataFrame(signed, "id long, fingerprint long"))
    root = {i: i for i in prints}
    for a, b in links.collect():
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    assert root == plain_groups(prints)


def test_near_fingerprints_share_a_bucket():
    draw = np.random.default_rng(3)
    one = draw.integers(0, 2**64, 3000, dtype=np.uint64)
    two = one.copy()
    for _ in range(3):
        two ^= np.uint64(1) << draw.integers(0, 64, 3000, dtype=np.uint64)
    keys = [fingerprints.bucket_keys(fingerprints.pivot_distances(x)) for x in (one, two)]
    assert (keys[0] == keys[1]).any(axis=1).all()
    assert (keys[0] == np.roll(keys[1], 1, axis=0)).any(axis=1).mean() < 0.01


def test_pieces_of_a_long_text_change_nothing(monkeypatch):
    text = prose(8, 900).encode()
    whole = fingerprints.fingerprint(text)
    for size in (1, 7, 64, 1000):
        monkeypatch.setattr(fingerprints, "_PIECE", size)
        assert fingerprints.fingerprint(text) == whole == plain_fingerprint(text.decode())


def test_odd_rows(spark):
    rows = documents(spark, ODD).withColumnRenamed("lang", "fingerprint").withColumnRenamed("source", "component_id")
    got = fingerprints.fingerprint_groups(rows).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id) == [
        (900, 900), (901, 900), (902, 900), (903, 903), (904, 904), (905, 905), (905, 905),
    ]
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert fingerprints.fingerprint_groups(rows.limit(0)).count() == 0
