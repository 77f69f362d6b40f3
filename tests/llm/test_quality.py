"""Text statistics against a brute-force count; outliers among invented documents."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from corpus_rows import ODD, documents, prose
from pyspark.sql import functions as F

from portolan.llm import quality

WORD = "[^\x20\x09-\x0d]+"


def counted(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {k + j for k, w in enumerate(windows) if w in often for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_statistics_equal_a_brute_force_count(spark):
    twelve = prose(9, 12)
    texts = [t for _, t, *_ in ODD] + [
        f"{twelve} {twelve} x {twelve}",
        "a b c d e f g h " * 3,
        "a\nb\na\n\n \na \nä#*$ %&|<> é",
        "\x0b x\u00a0y \r\n x\u00a0y",
        prose(2, 500) + "\n" + prose(2, 9),
    ]
    rows = documents(spark, list(enumerate(texts)))
    got = rows.select("doc_id", quality.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    assert {r.doc_id: tuple(r[c] for c in quality.STATISTICS) for r in got} == dict(enumerate(map(counted, texts)))


def test_outliers_go_and_clean_documents_stay(spark):
    clean = [(k, prose(k, 60 + k), "en", f"s{k % 2}") for k in range(200)]
    junk = [(500 + k, prose(k, 80).replace(" ", " | "), "en", "s0") for k in range(9)]
    rows = documents(spark, clean + junk + ODD).withColumnRenamed("n_chars", "estimate")
    kept = quality.keep_good(rows)
    assert kept.columns == rows.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {k for k in range(200)} | {905, None}
    assert quality.keep_good(rows.limit(0)).count() == 0


def test_a_handful_of_documents_is_judged_by_the_base_rules_alone(spark):
    rows = [(k, prose(k, 60), "en", "s0") for k in range(3)] + [(3, "extraordinarily " + " ".join(f"incomprehensible{k}" for k in range(60)), "en", "s1")]
    assert quality.keep_good(documents(spark, rows)).count() == 4


@pytest.mark.parametrize("seed", range(3))
def test_the_estimate_has_nearly_the_smallest_determinant(spark, seed, monkeypatch):
    monkeypatch.setattr(quality, "MIN_POOLED", 10)
    draw = np.random.default_rng(seed)
    n = 16
    chars = np.where(np.arange(n) < 4, 900, 500) + draw.integers(0, 60, n)
    symbols = np.where(np.arange(n) < 4, 60, 5) + draw.integers(0, 9, n)
    rows = [("en", "s0", (100, int(c), int(s), 10, int(d), 0)) for c, s, d in zip(chars, symbols, draw.integers(0, 3, n), strict=True)]
    fields = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
    stats = spark.createDataFrame(rows, f"lang string, source string, stats struct<{fields}>")
    vectors = np.array([r.v for r in stats.select(quality.feature_vector(F.col("stats")).alias("v")).collect()])

    def determinant(chosen):
        covariance = quality._bulk_correction() * np.cov(vectors[list(chosen)].T, bias=True)
        return np.linalg.det(covariance + np.diag(np.square(quality.SPREADS)))

    smallest = min(map(determinant, combinations(range(n), round(quality.BULK * n))))
    (fitted,) = quality.fit_estimates(stats).collect()
    assert smallest * 0.999 <= fitted.estimate.determinant <= smallest * 1.05
