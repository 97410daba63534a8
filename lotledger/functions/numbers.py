"""Number parsing and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_number(text: Column) -> Column:
    """Parse a currency amount or percentage, such as `R$ 120.000,50`, `120000.50` or `40,00%`.

    Only digits, commas, dots and minus signs are kept. If there is a comma, it is the decimal separator and
    dots are thousands separators; otherwise the dot is the decimal separator. Unparseable input returns null.
    """
    cleaned = F.regexp_replace(text, "[^0-9,.-]+", "")
    normalized = F.replace(F.replace(cleaned, F.lit(".")), F.lit(","), F.lit("."))
    number = (
        F.when(cleaned.contains(","), normalized).otherwise(cleaned).try_cast("double")
    )
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation, keeping every digit needed for an exact round trip."""
    text = number.cast("string")
    digits = F.regexp_replace(text, r"0?E.*|[-.]", "")
    decimal_pos = F.substring_index(text, "E", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), decimal_pos + 1), "0")
    large_text = F.concat(
        F.left(padded, decimal_pos), F.lit("."), F.substr(padded, decimal_pos + 1)
    )
    small_text = F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    expanded = F.concat(
        sign_text(number), F.when(decimal_pos > 0, large_text).otherwise(small_text)
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def sign_text(number: Column) -> Column:
    """Return a minus sign for a negative number, otherwise an empty string."""
    return F.when(number < 0, "-").otherwise("")


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(100 * part, total)


def positive_or_null(column: str) -> Column:
    """Return the column's value if it is positive, otherwise null."""
    return F.when(F.col(column) > 0, F.col(column))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given range, preserving nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
