"""Judging URLs by block and allow rules for hosts and paths.

A rule holds for its host, all subdomains and every path that starts with
its own.  Each URL is expanded into the host suffixes and path prefixes that
rules could have; these meet the rules on a short hash, full digests confirm,
and the longest rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.text import ASCII_UPPER, free_name, let, written
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]
DEFAULT = "allow"
PREFIX_DIGITS = 8  # hexadecimal digits of a digest that URLs and rules are joined on


def url_parts(url: Column) -> Column:
    """``host`` (A-Z lower-cased) and ``path`` of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return let(
        rest,
        lambda r: F.struct(
            F.translate(F.regexp_extract(r, r"^[^/?#]*", 0), ASCII_UPPER, ASCII_UPPER.lower()).alias("host"),
            F.regexp_extract(r, r"^[^/?#]*([^?#]*)", 1).alias("path"),
        ),
    )


def rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """One row per rule: ``host``, ``path``, ``verdict``."""
    return spark.createDataFrame([(r.host, r.path, r.verdict) for r in rules], "host string, path string, verdict string")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(df: DataFrame, url: str, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``df``.

    ``rules`` has ``host``, ``path`` and ``verdict`` and may be of any size.
    Where no rule fits, ``rule`` is NULL and the verdict is ``default``.  Of
    two rules, the longer text wins, then the longer host; of equal ones that
    contradict each other, ``block``.  Each different host and path is judged
    once, so a frequent URL is no more work than a rare one.
    """
    known = written(
        rules.groupBy(F.lower("host").alias("host"), "path").agg(F.max("verdict").alias("verdict")).select(
            F.col("host").alias("rule_host"),
            F.col("path").alias("rule_path"),
            "verdict",
            _digest(F.col("host"), F.col("path")).alias("digest"),
        ),
        "urls-rules",
    )
    # The expansions that rules could match: as many labels and characters as some rule has.
    sizes = known.agg(
        F.array_sort(F.collect_set(F.size(F.split("rule_host", r"\.")))).alias("labels"),
        F.array_sort(F.collect_set(F.length("rule_path"))).alias("lengths"),
    ).first()
    parts = df.select(url_parts(F.col(f"`{url}`")).alias("u")).select("u.host", "u.path").distinct()
    parts = written(parts, "urls-parts")
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in sizes["labels"]]).cast("array<int>"), lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in sizes["lengths"]]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    tried = (
        parts.withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("own_digest", _digest(F.col("suffix"), F.col("prefix")))
    )
    short = F.substring("digest", 1, PREFIX_DIGITS)
    matched = (
        tried.withColumn("short", F.substring("own_digest", 1, PREFIX_DIGITS))
        .join(small_side(known.withColumn("short", short)), "short")
        .where("own_digest = digest")
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(
                    (F.length("rule_host") + F.length("rule_path")).alias("length"),
                    F.length("rule_host").alias("host_length"),
                    F.concat("rule_host", "rule_path").alias("rule"),
                    "verdict",
                )
            ).alias("best")
        )
    )
    own = {c: free_name(df, f"_url_{c}") for c in ("host", "path", "best")}
    side = small_side(written(matched, "urls-matched")).select(*[F.col(c).alias(name) for c, name in own.items()])
    split = free_name(df, "_url_parts")
    judged = df.withColumn(split, url_parts(F.col(f"`{url}`")))
    joined = judged.join(
        side,
        (judged[f"{split}.host"] == side[own["host"]]) & (judged[f"{split}.path"] == side[own["path"]]),
        "left",
    )
    added = {"host": F.col(f"{split}.host"), "path": F.col(f"{split}.path"), "rule": F.col(f"{own['best']}.rule")}
    added["verdict"] = F.coalesce(F.col(f"{own['best']}.verdict"), F.lit(default))
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in added]
    return joined.select(*kept, *[c.alias(name) for name, c in added.items()])


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The production rules applied to every URL of the ``pages`` table."""
    pages = read_source(spark, root, "pages", ["page_id", "url"])
    return judge_urls(pages, "url", rule_table(spark, RULES)).select("page_id", "host", "path", "rule", "verdict")
