"""Locale-independent display formatting. Numbers use half-even rounding, and nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.numbers import sign_text


def whole_number_text(number: Column, grouped: bool = True) -> Column:
    """Format a number as `12,345` or `12345`. A negative number keeps its sign even if it rounds to 0."""
    digits = F.format_number(F.abs(number), 0)
    return F.concat(
        sign_text(number), digits if grouped else F.replace(digits, F.lit(","))
    )


def money_text(amount: Column, grouped: bool = True) -> Column:
    """Format an amount as `R$ 1,234,568` or `R$ 1234568`."""
    return F.concat(F.lit("R$ "), whole_number_text(amount, grouped))


def percent_text(percent: Column) -> Column:
    """Format a percentage as `40%`."""
    return F.concat(whole_number_text(percent, grouped=False), F.lit("%"))


def time_text(time: Column) -> Column:
    """`31/01/2024 08:00`. `date_format` would move times that the session's zone skips in spring."""
    return F.regexp_replace(
        time.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3/$2/$1 $4"
    )
