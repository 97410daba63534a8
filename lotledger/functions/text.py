"""String cleaning and normalization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace. Unlike `trim`, this includes tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(column, F.lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def all_non_empty(*columns: str | Column) -> Column:
    """Return whether all the string columns are non-null and non-empty."""
    return (
        F.array_min(
            F.array(*(F.coalesce(F.octet_length(text), F.lit(0)) for text in columns))
        )
        > 0
    )


def fold(text: Column) -> Column:
    """Normalize text to unaccented lowercase letters and digits, with single spaces between words."""
    lowered = F.lower(text)
    without_diacritics = F.regexp_replace(
        F.translate(lowered, *_accent_table()), r"\p{M}", ""
    )
    unaccented = F.when(
        F.length(lowered) == F.octet_length(lowered), lowered
    ).otherwise(without_diacritics)
    return F.trim(F.regexp_replace(unaccented, "[^a-z0-9]+", " "))


@cache
def _accent_table() -> tuple[str, str]:
    """Return the `translate` arguments that map accented characters to their a-z base letters."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, 0x2000))
    }
    accent_map = {char: base for char, base in base_chars.items() if "a" <= base <= "z"}
    return "".join(accent_map), "".join(accent_map.values())
