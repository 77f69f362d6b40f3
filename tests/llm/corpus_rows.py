"""Small invented corpora for the tests; none of the texts is real."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """``n`` made-up words in sentences, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "sun", "ve"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def documents(spark, rows):
    """A ``documents`` table of ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    full = [(r[0], r[1], *(r[2:] or ("en", "s0")), len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


ODD = [
    (900, None, None, None),
    (901, "", "en", "s0"),
    (902, " \t\n ", None, "s0"),
    (903, "one", "en", None),
    (904, "long " * 30_000, "en", "s0"),
    (905, prose(5, 40), "en", "s0"),
    (905, prose(5, 40), "en", "s0"),
    (None, prose(6, 40), "en", "s0"),
]
