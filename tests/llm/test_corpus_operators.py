"""Boilerplate lines, contamination, mixing, URLs, conversations, licences and tokens on invented rows."""

import base64
import random
import re
import textwrap
from collections import Counter

import pytest
from corpus_rows import ODD, documents, prose
from pyspark.sql import functions as F

from portolan.llm import contamination, conversations, licences, lines, mixing, tokens, urls


def test_boilerplate_goes_but_copies_stay(spark):
    footer, copied = "Subscribe to our made-up letter", f"{prose(1, 30)}\n{prose(2, 30)}\n{prose(3, 30)}"
    rows = [(k, f"{prose(100 + k, 20)}\n  {footer}\n{prose(300 + k, 20)}", "en", f"s{k % 12}") for k in range(48)]
    rows += [(100 + k, copied, "en", f"s{k % 12}") for k in range(48)]
    rows += [(200 + k, f"{prose(500 + k, 20)}\nOn few sites this line stands", "en", f"s{k % 9}") for k in range(48)]
    df = documents(spark, rows + ODD)
    got = {r.doc_id: (r.text, r.n) for r in lines.without_boilerplate(df, "source", "n").collect()}
    for doc_id, text, *_ in rows + ODD:
        expected = (text.replace(f"  {footer}\n", ""), 1) if doc_id is not None and doc_id < 100 else (text, 0)
        assert got[doc_id] == expected
    assert lines.cut_boilerplate(df).columns == df.columns
    assert lines.cut_boilerplate(df.limit(0)).count() == 0


@pytest.mark.parametrize("min_sites", [10, 300])
def test_widespread_lines_equal_a_count_of_sites(spark, min_sites):
    draw = random.Random(min_sites)
    rows = []
    for line in range(60):
        sites = draw.sample(range(2 * min_sites), draw.randint(min_sites * 3 // 5, min_sites * 7 // 5))
        rows += [(None, f"line number {line}", "en", f"s{k}" if k else None) for k in sites for _ in range(draw.randint(1, 3))]
    table = lines.line_table(documents(spark, rows), "source")
    names = {r.h: r.text for r in documents(spark, rows).select("text", F.xxhash64("text").alias("h")).distinct().collect()}
    counts = Counter(text for text, _ in {(r[1], r[3]) for r in rows})
    got = [names[r.line] for r in lines.widespread_lines(table, min_sites).collect()]
    assert sorted(got) == sorted(text for text, n in counts.items() if n >= min_sites)


def test_shared_passages_go_whatever_stands_around_them(spark):
    passage = "We made up this notice\nof three whole lines\nfor the test alone"
    rows = [(k, f"{prose(100 + k, 30)}\n\n{passage}\n\n{prose(300 + k, 30)}", "en", f"s{k % 12}") for k in range(24)]
    # One document with the passage exists in many copies, some of them edited.
    copied = f"{prose(1, 60)}\n{passage}\n{prose(2, 60)}"
    rows += [(100 + k, copied, "en", f"s{k % 12}") for k in range(200)]
    rows += [(400 + k, f"{copied}\nCopy number {k} was edited", "en", f"s{k % 12}") for k in range(24)]
    got = {r.doc_id: (r.text, r.n) for r in lines.without_boilerplate(documents(spark, rows), "source", "n").collect()}
    assert got == {k: (text.replace(f"{passage}\n", ""), 3) for k, text, *_ in rows}


def test_short_boilerplate_goes_and_bare_marks_stay(spark):
    rows = [(k, f"{prose(100 + k, 30)}\nRead more\n}}\n 7 \n{prose(300 + k, 30)}\nHome", "en", f"s{k % 12}") for k in range(24)]
    rows += [(100 + k, f"{prose(500 + k, 30)}\nOn nine sites", "en", f"s{k % 9}") for k in range(24)]
    got = {r.doc_id: r.text for r in lines.without_boilerplate(documents(spark, rows), "source", "n").collect()}
    assert got == {k: text.replace("Read more\n", "").replace("\nHome", "") for k, text, *_ in rows}


def test_benchmark_items_are_found_with_other_case_and_punctuation(spark):
    items = [(1, prose(1, 40)), (2, prose(2, 15)), (3, "too short"), (4, None), (5, prose(2, 15))]
    hidden = re.sub(" ", ", ", prose(1, 40).upper())
    rows = [(1, f"{prose(50, 200)} {hidden} {prose(51, 90)}"), (2, prose(2, 15)), (3, prose(7, 300)), (4, "Too short!")]
    rows += [(6, f"too short {prose(8, 30)}"), (7, "too short indeed")]
    rows += [(5, f"{prose(60, 30)} {' '.join(prose(1, 40).split()[:20])}")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = documents(spark, rows + ODD)
    got = contamination.contaminated(df, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in got} == {(1, 1, 200), (2, 2, 0), (2, 5, 0), (4, 3, 0)}
    left = contamination.drop_contaminated(df, benchmark)
    assert left.columns == df.columns and left.count() == df.count() - 3
    assert contamination.drop_contaminated(df, benchmark.limit(0)).count() == df.count()
    assert contamination.contaminated(df.limit(0), benchmark).count() == 0


def test_edited_copies_of_an_item_with_several_ids_are_found(spark):
    item = prose(1, 104).split()
    edited = " ".join([*item[:50], "changed", *item[51:]])
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k in range(5)], "item_id long, text string")
    got = contamination.contaminated(documents(spark, [(1, f"{prose(50, 60)} {edited} {prose(51, 60)}")]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start, round(r.similarity, 2)) for r in got} == {(1, k, 60, 0.9) for k in range(5)}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = [(["a", "x", "1"], 10), (["a", "x", "2"], 1000), (["a", "y", "3"], 1000), (["b", "z", "4"], 1000)]
    df = spark.createDataFrame(leaves, "path array<string>, tokens long")
    got = {r.path: round(r.budget, 6) for r in mixing.leaf_budgets(df, {}, 400 / 3010, 1).collect()}
    assert got == {"a/x/1": 10, "a/x/2": 90, "a/y/3": 100, "b/z/4": 200}


def test_a_source_gives_whole_epochs_and_a_prefix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_SLICE", 16)
    rows = [(k, prose(k, 10), "en", "src0") for k in range(200)] + [(1000 + k, prose(k, 10), "en", "s1") for k in range(20)]
    df = documents(spark, rows + ODD[:3])
    got = mixing.mixed(df, "times", weights={"crawl": 1.0, "curated": 1.0}, budget_share=0.5, max_epochs=4).collect()
    used = {s: sum(10 * r.times for r in got if r.source == s) for s in ("src0", "s1")}
    assert used == {"src0": 550, "s1": 550}
    assert {r.times for r in got if r.source == "s1"} == {2, 3}
    assert mixing.mixed(df.limit(0), "times").count() == 0


@pytest.mark.parametrize(
    "url, expected",
    [
        ("http://A.Example.NET/en/1?x#y", ("a.example.net", "/en/1", "example.net/en/", "allow")),
        ("http://example.net/de/", ("example.net", "/de/", "net/", "block")),
        ("http://notexample.com/de/", ("notexample.com", "/de/", None, "allow")),
        ("http://example.com/de/x", ("example.com", "/de/x", "example.com/de/", "block")),
        ("x://net", ("net", "", None, "allow")),
        ("no host", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
        ("http://a.org?/fr/", ("a.org", "", None, "allow")),
    ],
)
def test_url_verdicts(spark, url, expected):
    df = spark.createDataFrame([(1, url, "own")], "page_id long, url string, host string")
    row = urls.judge_urls(df, "url", urls.rule_table(spark, urls.RULES)).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected


def test_only_the_longest_snapshot_is_rendered(spark):
    turns = [("user", "Hi, is this made up?"), ("assistant", "Yes."), ("user", "Fine.")]  # invented for this test
    rows = [(c, k, *turns[k]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for k in range(n)]
    rows += [(2, 0, *turns[0]), (5, 0, None, None), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in conversations.render(df).collect()}
    whole = "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)
    assert got == {2: (3, whole), 5: (1, "<|unknown|>\n\n<|end|>\n")}
    assert conversations.render(df.limit(0)).count() == 0


def test_licence_rules_need_their_sentences_in_order(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
    as_is = 'The software is provided "as is", without warranty of any kind!'
    rows = [(1, f"Intro.\n{grant} {as_is}"), (2, f"{as_is} {grant}"), (3, "Licensed under CC BY-NC 4.0."), (4, "No licence")]
    got = licences.licensed_documents(documents(spark, rows + ODD)).collect()
    assert {tuple(r) for r in got} == {
        (1, "MIT", "mit-grant as-is", 1),
        (2, "MIT", "mit-grant", 1),
        (3, "CC-BY-NC-4.0", "cc-by-nc-4", 0),
    }


def test_standard_notices_are_found_when_wrapped(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of"
        " the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO'
        " THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    )
    gnu = "it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    notices = {
        "MIT": "MIT License\nCopyright (c) nobody\n" + "\n\n".join(textwrap.fill(part, 80) for part in mit),
        "Apache-2.0": '# Licensed under the Apache License, Version 2.0\n# (the "License"); you may not use this file',
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"
        " that the following conditions\nare met:\n1. Redistributions",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify\n"
        + gnu.format("General")
        + ", either version 3 of the License, or\n(at your option) any later version.",
        "LGPL-2.1": "This library is free software; you can redistribute it and/or\nmodify "
        + gnu.format("Lesser General")
        + "; either\nversion 2.1 of the License, or (at your option) any later version.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.",
        "all-rights-reserved": "A heading\nAll rights reserved\nAnother line",
    }
    rows = [(k, f"Intro\n{notice}") for k, notice in enumerate(notices.values())]
    got = licences.licensed_documents(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.licence) for r in got] == list(enumerate(notices))


def test_section_tokens_add_up(spark):
    # A made-up vocabulary: all bytes, and one token that crosses a line break.
    known = [bytes([b]) for b in range(256)] + [b"\n\n"]
    ranks = b"\n".join(base64.b64encode(t) + b" " + str(k).encode() for k, t in enumerate(known))
    df = documents(spark, [(1, "ab\n\n"), (2, None), (3, ""), (4, "é")])
    got = [tuple(r) for r in tokens.count_tokens(df, ranks).orderBy("doc_id", "section").collect()]
    assert got == [(1, 0, 0, 3, 3), (1, 1, 3, 1, 0), (4, 0, 0, 1, 2)]


def test_slashes_in_names_keep_sources_apart(spark):
    df = documents(spark, [(1, prose(1, 50), "en/a", "b"), (2, prose(2, 50), "en", "a/b"), (3, prose(3, 50), "en%2Fa", "b")])
    got = mixing.mixed(df, "times", budget_share=1.0, max_epochs=1).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3]


def test_long_runs_of_blanks_have_the_same_tokens():
    known = {bytes([k]): k for k in range(256)} | {b"  ": 256, b"    ": 257, b" x": 258}
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in known.items())
    encoding, lengths = tokens._encoding(ranks)
    text = "a" + " " * 20_001 + "x\n\n" + "\t" * 15_000 + "\ny z" + " " * 12_000
    parts = tokens.pieces(text)
    assert len(parts) == 3 and "".join(parts) == text
    assert [t for p in parts for t in encoding.encode(p)] == encoding.encode(text)
    first, n_chars, counts = tokens.section_counts("b" + " " * 3_000_000 + "x", encoding, lengths)
    assert n_chars.tolist() == [3_000_002] and counts.tolist() == [1 + -(-2_999_999 // 4) + 1 + 1]
