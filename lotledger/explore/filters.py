"""Filter and search the listings in a snapshot."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import null_to_empty

FILTERED_COLUMNS = (
    "uf",
    "cidade",
    "bairro",
    "endereco",
    "preco",
    "desconto",
    "modalidade",
)


@dataclass(frozen=True)
class ListingFilter:
    """Listing filter criteria. An empty list, a blank search or a discount of 0 disables that criterion."""

    states: Sequence[str] = ()
    cities: Sequence[str] = ()
    stages: Sequence[str] = ()
    min_price: float = 0
    max_price: float | None = None
    min_discount: float = 0
    search: str = ""
    literal_search: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The listing columns required by the active predicates."""
        is_required = {
            "uf": self.states,
            "cidade": self.cities,
            "modalidade": self.stages,
            "preco": True,
            "desconto": self.min_discount > 0,
            **dict.fromkeys(("bairro", "endereco"), self.search.strip()),
        }
        return tuple(name for name, active in is_required.items() if active)

    def condition(self, test_price: bool = True) -> Column:
        """Combine the active predicates, using literals to allow pushdown. Null prices match any price range."""
        allowed_values = {
            "uf": self.states,
            "cidade": self.cities,
            "modalidade": self.stages,
        }
        predicates = [
            F.col(name).isin(*allowed)
            for name, allowed in allowed_values.items()
            if allowed
        ]
        if test_price:
            price = F.col("preco")
            in_range = price >= self.min_price
            if self.max_price is not None:
                in_range &= price <= self.max_price
            predicates.append(in_range | price.isNull())
        if self.min_discount > 0:
            predicates.append(F.col("desconto") >= self.min_discount)
        if self.search.strip():
            predicates.append(address_matches(self.search, self.literal_search))
        return reduce(operator.and_, predicates, F.lit(True))


def searchable_text() -> Column:
    """Return the lowercased neighbourhood and address, separated by a space even if either is null."""
    return F.lower(
        F.concat(null_to_empty("bairro"), F.lit(" "), null_to_empty("endereco"))
    )


def address_matches(search: str, literal: bool = False) -> Column:
    """Match the stripped, lowercased `search` against the searchable text as a regex, or a substring if `literal`."""
    pattern = search.strip().lower()
    return (
        searchable_text().contains(pattern)
        if literal
        else searchable_text().rlike(pattern)
    )


def price_ceiling() -> Column:
    """Return an aggregate for the price slider's upper bound: the maximum price, or 0 if none is positive."""
    return F.greatest(F.max("preco"), F.lit(0.0))


def has_prices(snapshot: DataFrame) -> bool:
    """Return whether any price is positive. If none is, price range filtering is disabled."""
    return snapshot.agg(price_ceiling()).first()[0] > 0


def filter_listings(snapshot: DataFrame, listing_filter: ListingFilter) -> DataFrame:
    """Return the listings in a snapshot that match the filter."""
    return snapshot.filter(listing_filter.condition(test_price=has_prices(snapshot)))


def search_addresses(snapshot: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Evaluate all patterns in one pass, returning a row per listing and matching `search_no` (1-based)."""
    hits = F.array(
        *(
            F.when(address_matches(pattern), search_no)
            for search_no, pattern in enumerate(patterns, 1)
        )
    )
    exploded = snapshot.withColumn("_hits", hits).select(
        F.explode_outer("_hits").alias("search_no"), *snapshot.columns
    )
    return exploded.dropna(subset="search_no")
