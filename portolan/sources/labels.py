"""Code and label entries of a SAS ``proc format`` description file.

The file arrives as rows of ``(line_no, line)``.  A section opens at a line
``value NAME`` and closes at the next line that is ``;`` after trimming.
Inside a section an entry line reads ``code = 'label'``: the code may be bare
or quoted and padded with blanks or tabs, and the label is single-quoted
with ``''`` standing for one quote, so it may hold ``;``, ``=`` or commas.
Comments may span lines; comment marks inside a quoted text are text.

Everything runs as DataFrame work: section bounds come from the few marker
lines, lines are attached to their section with a bucketed range join, and
entries are parsed with regular expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.text import code_as_number, split_part_or_null, strip_chars
from portolan.operators.joins import range_join

SECTION_START = r"^\s*value\s+(\S+)\s*$"
# code, then '=', then a quoted label; possessive loops keep long lines linear.
ENTRY = r"^([^=]*+)=[ \t]*+'((?:[^']++|'')*+)'"
QUOTED = r"'(?:[^']|'')*+'"
COMMENT = r"/\*.*?\*/"
OPEN_COMMENT = r"/\*.*$"

COUNTRY_SECTION = "ctrycd"
PORT_SECTION = "$portcd"
MODE_SECTION = "modecd"
STATE_SECTION = "addrcd"
VISA_SECTION = "visacd"


def without_comments(lines: DataFrame) -> DataFrame:
    """``lines`` with comments cut from ``line``; line numbers stay.

    Only lines with a comment mark decide where a comment that spans lines
    begins and ends; they are a few of a file of fixed size, and are followed
    in order in one aggregate.
    """
    line = F.col("line")
    after_close = F.when(line.contains("*/"), F.regexp_replace(line, r"^.*?\*/", ""))

    def left_open(text: Column) -> Column:
        """Whether a comment begins in ``text`` and doesn't end there."""
        return F.coalesce(F.regexp_replace(text, f"{QUOTED}|{COMMENT}", "").contains("/*"), F.lit(False))

    marks = lines.where(line.contains("/*") | line.contains("*/")).select(
        "line_no",
        left_open(line).alias("from_text"),
        F.when(after_close.isNull(), True).otherwise(left_open(after_close)).alias("from_comment"),
    )
    seen = F.aggregate(
        F.array_sort(F.collect_list(F.struct("line_no", "from_text", "from_comment"))),
        F.array().cast("array<struct<line_no:bigint,open:boolean>>"),
        lambda states, m: F.array_append(
            states,
            F.struct(
                m["line_no"].cast("bigint").alias("line_no"),
                F.when(F.coalesce(F.get(states, F.size(states) - 1)["open"], F.lit(False)), m["from_comment"])
                .otherwise(m["from_text"])
                .alias("open"),
            ),
        ),
    )
    followed = lines.withColumn("_states", marks.agg(seen.alias("states")).scalar())
    before = F.filter("_states", lambda s: s["line_no"] < F.col("line_no"))
    inside = F.coalesce(F.get(before, F.size(before) - 1)["open"], F.lit(False))
    text = F.when(inside, F.coalesce(after_close, F.lit(""))).otherwise(line)
    plain = F.regexp_replace(F.regexp_replace(text, f"({QUOTED})|{COMMENT}", "$1"), f"({QUOTED})|{OPEN_COMMENT}", "$1")
    return followed.withColumn("line", plain).drop("_states")


def sections(lines: DataFrame) -> DataFrame:
    """``(section, start, end)``: line numbers of each ``value`` line and its closing ``;``.

    Only marker lines reach the ordered window, and a section left open at
    the end of the file runs to the last line.
    """
    name = F.regexp_extract("line", SECTION_START, 1)
    is_start = F.col("line").rlike(SECTION_START)
    is_end = F.btrim(F.col("line"), F.lit(" \t\r")) == ";"
    markers = lines.where(is_start | is_end).select(
        "line_no", F.when(is_start, name).alias("section")
    )
    nxt = Window.orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)
    # The first ';' marker after a start closes it; later starts also close it.
    with_end = markers.select(
        "line_no",
        "section",
        F.first("line_no").over(nxt).alias("next_marker"),
    )
    return with_end.where(F.col("section").isNotNull()).select(
        "section",
        F.col("line_no").alias("start"),
        F.coalesce(F.col("next_marker"), lines.select(F.max("line_no") + 1).scalar()).alias("end"),
    )


def entries(lines: DataFrame) -> DataFrame:
    """Every entry line inside a section: ``section, line_no, code, label``.

    Comments are cut first; lines without ``=`` and a quoted label, blank
    lines and lines outside sections give no row.  Repeated codes all appear.
    """
    lines = without_comments(lines)
    inside = range_join(lines, "line_no", sections(lines), "start", "end")
    parsed = inside.select("section", "line_no", F.col("line").alias("_text")).where(F.col("_text").rlike(ENTRY))
    return parsed.select(
        "section",
        "line_no",
        strip_chars(F.regexp_extract("_text", ENTRY, 1), " \t'").alias("code"),
        strip_chars(
            F.regexp_replace(F.regexp_extract("_text", ENTRY, 2), "''", "'"), " \t"
        ).alias("label"),
    )


def section_lookup(entries_df: DataFrame, section: str) -> DataFrame:
    """``(code, label)`` for one section; for a repeated code the later line wins."""
    return (
        entries_df.where(F.col("section") == section)
        .groupBy("code")
        .agg(F.max_by("label", "line_no").alias("label"))
    )


def numeric_lookup(lookup: DataFrame, label: str = "label") -> DataFrame:
    """``(code_num, label)`` with codes read as numbers; codes that are not numbers drop out.

    When two code texts read as the same number (``101`` and ``0101``) the
    smaller text wins, so joining on ``code_num`` never multiplies rows.
    """
    return (
        lookup.select(code_as_number("code").alias("code_num"), "code", label)
        .where(F.col("code_num").isNotNull())
        .groupBy("code_num")
        .agg(F.min_by(label, "code").alias(label))
    )


def city_state(label_col: str = "label") -> list:
    """Split a port label ``CITY, ST[, ...]`` into trimmed city and state columns."""
    return [
        strip_chars(split_part_or_null(label_col, ",", 0), " \t").alias("city"),
        strip_chars(split_part_or_null(label_col, ",", 1), " \t").alias("state"),
    ]
