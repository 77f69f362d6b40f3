"""Near duplicates against a brute-force comparison of all pairs."""

import itertools
import re

import numpy as np
from corpus_rows import ODD, documents, prose

from portolan.llm import near_duplicates
from portolan.llm.components import connected_components


def shingles(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = re.findall("[^\x20\x09-\x0d]+", lower)
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[k : k + 5]) for k in range(len(found) - 4)}


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    root = dict(zip(sets, sets, strict=True))
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def edited(text, places):
    out = text.split(" ")
    for k in places:
        out[k] = f"edit{k}"
    return " ".join(out)


def test_equals_brute_force(spark):
    base = prose(1, 300)
    rows = [(10, base), (11, base.upper()), (12, base.replace(" ", "\t\n"))]
    # A chain: each text is close to the next one but not to the ends.
    rows += [(20 + k, edited(base, range(0, 4 * k, 4))) for k in range(1, 9)]
    rows += [(40 + k, prose(k, 60)) for k in range(2, 20)]
    rows += [(70, "one two"), (71, "ONE  two"), (72, "two one"), (73, None), (74, ""), (75, " \n")]
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in got} == brute_force(rows)


def test_large_group_with_members_that_only_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = prose(3, 200)
    rows = [(k, edited(base, [(7 * k + 11 * j) % 200 for j in range(k % 6)])) for k in range(60)]
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in got} == brute_force(rows)


def test_similar_counts_exactly():
    one, two, three = (np.arange(a, b, dtype=np.uint64) for a, b in ((0, 100), (8, 100), (16, 100)))
    near = near_duplicates.similar([one, two, three])
    assert near.tolist() == [[True, True, False], [True, True, True], [False, True, True]]


def test_components_of_chains_stars_and_repeats(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(100, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.root for r in got} == {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 120)}


def test_one_row_of_each_group_stays(spark):
    rows = documents(spark, [*ODD, (1, prose(5, 40), "en", "s0")]).withColumnRenamed("n_chars", "root")
    kept = near_duplicates.keep_one_each(rows)
    assert kept.columns == rows.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert ids == [1, 900, 901, 902, 903, 904, None]
    assert near_duplicates.keep_one_each(rows.limit(0)).count() == 0


def test_similarity_is_a_parameter(spark):
    base = prose(9, 300)
    rows = [(1, base), (2, edited(base, range(0, 300, 50))), (3, edited(base, range(3, 180, 30)))]
    for percent in (70, 80, 85):
        got = near_duplicates.near_duplicate_groups(documents(spark, rows), percent).collect()
        assert {r.doc_id: tuple(r)[1:4] for r in got} == brute_force(rows, percent)


def test_removal_reaches_down_to_four_fifths(spark):
    base = prose(9, 300)
    near = edited(base, range(3, 180, 30))
    one, two = shingles(base), shingles(near)
    assert 0.8 <= len(one & two) / len(one | two) < 0.85
    assert [r.doc_id for r in near_duplicates.keep_one_each(documents(spark, [(1, base), (2, near)])).collect()] == [1]


def test_lower_similarity_takes_more_bands():
    assert near_duplicates.search_for(85) == (85, 20, 63)
    assert near_duplicates.search_for(80) == (80, 29, 87)
