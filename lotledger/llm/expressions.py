"""Helpers for building expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, binding `value` once so Spark does not re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to `count - 1`. `count` must be positive."""
    return F.sequence(F.lit(0), count - 1)
