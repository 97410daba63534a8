"""Facts in a free-text description such as `Casa – 64,3 m², 2 quartos`. Each is null if it is absent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import empty_to_null


def property_kind(description: Column) -> Column:
    """Extract the property type as the lowercased leading word of the description."""
    return empty_to_null(F.regexp_extract(F.lower(description), r"\A\p{L}+", 0))


def area_m2(description: Column) -> Column:
    """Extract the first area given in square metres."""
    area_text = F.regexp_extract(
        description, r"(?i)(?<!\d)(\d++(?:[.,]\d++)?) m[²2]", 1
    )
    return F.translate(area_text, ",", ".").try_cast("double")


def bedrooms(description: Column) -> Column:
    """Extract the first bedroom count."""
    return F.regexp_extract(description, r"(?i)(?<!\d)(\d\d?) quarto", 1).try_cast(
        "int"
    )
