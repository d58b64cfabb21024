"""Text cleaning: missing-value tokens, space trimming, strict integers, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the delivered CSV files (the default NA strings of
# the pandas CSV reader the deliveries were written for).  Matched exactly and
# case-sensitively; '#REF!' and '#VALUE!' are not tokens.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

TRUE_WORDS = ("true", "t", "1")
FALSE_WORDS = ("false", "f", "0")


def nullify_tokens(c: Column) -> Column:
    """NULL where the text is one of the missing-value tokens, else the text."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing blanks (U+0020 only; tabs are kept)."""
    return F.trim(c)


def is_integer_text(c: Column) -> Column:
    """True when ``c``, trimmed of spaces, is a signed decimal that fits 64 bits."""
    t = strip_spaces(c)
    return F.coalesce(t.rlike(_INTEGER_TEXT) & t.try_cast("bigint").isNotNull(), F.lit(False))


def to_long(c: Column) -> Column:
    """Strict 64-bit integer of a space-padded decimal text, NULL otherwise."""
    t = strip_spaces(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def is_flag_text(c: Column) -> Column:
    """True when ``c`` is a recognised boolean word (any case, spaces trimmed)."""
    w = F.lower(strip_spaces(c))
    return F.coalesce(w.isin(*TRUE_WORDS, *FALSE_WORDS), F.lit(False))


def to_flag(c: Column) -> Column:
    """Parse true/t/1 and false/f/0 in any case; anything else is NULL."""
    w = F.lower(strip_spaces(c))
    return F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))


def country(c: Column) -> Column:
    """Normalised country text: spaces trimmed, upper case, no Unicode folding."""
    return F.upper(strip_spaces(c))
