"""Text and number expressions used by the lake builders and analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions.columns import as_column

# Spellings of the United States accepted by the temperature coverage check
# (compared with the lower-cased, untrimmed Country).
US_COVERAGE_ALIASES = ("usa", "united states of america", "us")

# Spellings unified to "United States" by the climate analyses
# (compared with the trimmed, lower-cased Country).
US_SPELLINGS = ("usa", "us", "united states", "united states of america")


def strip_chars(c, chars: str = " \t'") -> Column:
    """Remove the given characters from both ends (blanks, tabs and quotes by default)."""
    return F.btrim(as_column(c), F.lit(chars))


def lower_text(c) -> Column:
    """Lower-case with Unicode rules; NULL passes through."""
    return F.lower(as_column(c))


def split_part_or_null(c, sep: str, index: int) -> Column:
    """Part ``index`` (0-based) of ``c`` split on a literal separator; NULL when absent."""
    return F.get(F.split(as_column(c), _regex_literal(sep)), index)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def in_aliases(c, aliases: Iterable[str], trim: bool = False) -> Column:
    """True when the lower-cased text equals one of ``aliases``; NULL input gives false."""
    s = lower_text(c)
    if trim:
        s = F.trim(s)
    return F.coalesce(s.isin(list(aliases)), F.lit(False))


def is_us_country(c) -> Column:
    """True for any United States spelling, ignoring case and outer blanks."""
    return in_aliases(c, US_SPELLINGS, trim=True)


def int_or_null(c) -> Column:
    """Integer text read as a bigint; other text (decimals, junk) and NULL give NULL."""
    s = F.trim(as_column(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def number_or_null(c) -> Column:
    """Decimal text read as a double; text that is not a finite number gives NULL."""
    s = F.trim(as_column(c))
    return F.when(
        s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
        s.try_cast("double"),
    )


def code_as_number(c) -> Column:
    """A code text read as a double for numeric matching; non-numeric codes give NULL."""
    return number_or_null(c)
