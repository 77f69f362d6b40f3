"""The Merkle manifest against a plain computation of trees and proofs."""

import random
import zlib
from hashlib import sha256

import pytest
from corpus_rows import DOCUMENTS, ODD, documents

from portolan.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row, tampered=False):
    doc_id, text, lang, source, n_chars = row
    if tampered and text is not None:
        text = "".join(c.lower() if c.isascii() else c for c in text)
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The root of ``nodes`` and, for each, its siblings before and after it on every level."""
    paths, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, joined = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for k in range(len(run)):
                for member in groups[at + k]:
                    paths[member].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest("".join(run)))
            joined.append(sum(groups[at : at + 8], []))
        nodes, groups = parents, joined
    return nodes[0], paths


def plain_manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))
    members = [sorted((r for r in rows if r[2] == lang), key=order) for lang in langs]
    trees = [climb([plain_leaf(r) for r in own]) for own in members]
    root, across = climb([subroot for subroot, _ in trees])
    found = []
    for own, (subroot, paths), above in zip(members, trees, across, strict=True):
        for row, path in zip(own, paths, strict=True):
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            node = plain_leaf(row, tampered)
            for before, after in path + above:
                node = digest(before + node + after)
            proof = digest("".join(b + a for b, a in path + above))
            found.append((row[0], plain_leaf(row), subroot, root, proof, node, node == root))
    return found


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 700, "de": 64, "é": 65, "fr": 1, None: 3}])
def test_equals_a_plain_computation(spark, sizes):
    draw = random.Random(4)
    ids = draw.sample(range(10**6), sum(sizes.values()))
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    texts = [draw.choice(["Some Words", "no capitals", "", "Ünï Code", None]) for _ in ids]
    rows = [(i, t, lang, "s", len(t or "")) for i, t, lang in zip(ids, texts, langs, strict=True)]
    got = manifest.manifest(spark.createDataFrame(rows, DOCUMENTS).repartition(5)).collect()
    assert ordered(got) == ordered(plain_manifest(rows))


def test_more_languages_than_one_run_joins(spark):
    rows = [(k, f"Text {k}", f"l{k % 20}", None, None) for k in range(50)]
    got = manifest.manifest(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert ordered(got) == ordered(plain_manifest(rows))
    assert {r.verified for r in got} == {True, False}


def test_odd_rows(spark):
    rows = documents(spark, ODD)
    got = manifest.manifest(rows.selectExpr("*", "1 as root", "2 as position", "3 as leaf")).collect()
    assert ordered(got) == ordered(plain_manifest([tuple(r) for r in rows.collect()]))
    assert manifest.manifest(rows.limit(0)).count() == 0
