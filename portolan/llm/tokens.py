"""Token counts of the sections of documents.

A document is encoded once, as a whole, since cutting it first would change
the tokens at the cuts.  Each token is then attributed to the section that
holds its first character.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.sources.tables import read_source

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_LINE_BREAK = 10


@cache
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the length in bytes of each token."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(known.values()) + 1, dtype=np.int64)
    lengths[list(known.values())] = [len(token) for token in known]
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=known, special_tokens={}), lengths


def pieces(text: str) -> list[str]:
    """``text`` cut where very long runs of blanks end, with the same tokens as the whole.

    A run's last blank belongs to what follows it, so the cut is before it;
    the pattern would need a step back for every blank to find that place.
    """
    cuts = [m.end() - 1 for m in LONG_BLANKS.finditer(text) if m.end() < len(text)]
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


def section_counts(text: str, encoding: tiktoken.Encoding, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line of ``text`` its first character, its length in characters and its tokens.

    A line includes its line break.  A token that begins inside a character
    belongs to the line of that character.
    """
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    tokens = lengths[np.concatenate([encoding.encode_to_numpy(piece) for piece in pieces(text)])]
    starts = np.cumsum(tokens) - tokens
    cuts = np.flatnonzero(data[:-1] == _LINE_BREAK) + 1
    edges = np.concatenate([[0], cuts, [len(data)]])
    counts = np.diff(np.searchsorted(starts, edges))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[edges]
    return characters[:-1], np.diff(characters), counts


def _counter(ranks: Callable[[], bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [section_counts(text, encoding, lengths) for text in part.column(1).to_pylist()]
                sizes = [len(first) for first, _, _ in found]
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                        pa.array(np.concatenate([np.arange(n) for n in sizes])),
                        *map(pa.array, columns),
                    ],
                    names=["doc_id", "section", "start", "n_chars", "n_tokens"],
                )

    return count


def count_tokens(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """One row per line of each text: ``doc_id``, ``section``, ``start``, ``n_chars``, ``n_tokens``.

    ``vocabulary`` is the content of a rank file, which is sent to the
    executors.  The tokens of all sections add up to those of the whole text.
    NULL and empty texts have no row; repeated rows are counted each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    texts = documents.where(F.length("text") > 0).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        _counter(lambda: shared.value), "doc_id long, section long, start long, n_chars long, n_tokens long"
    )


def section_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts per line of the ``documents`` table.

    ``tokenizers`` is the folder of the rank file on the machine that starts
    the job; by default the environment variable ``TOKENIZER_DIR`` names it.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    return count_tokens(read_source(spark, root, "documents", ["doc_id", "text"]), vocabulary)
