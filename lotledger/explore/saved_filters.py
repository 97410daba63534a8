"""Batch evaluation of saved filters against listings."""

from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.explore.figures import compute_listing_kpis
from lotledger.explore.filters import has_prices, searchable_text
from lotledger.functions.text import empty_to_null, strip
from lotledger.operators.skew import LookupTable
from lotledger.sources.scratch import materialize

# Maps each list filter to the listing column it restricts, most selective first.
_LIST_FILTER_COLUMNS = {"cidades": "cidade", "ufs": "uf", "modalidades": "modalidade"}
_WILDCARD = "*"


@dataclass(frozen=True)
class FilterIndex:
    """Inverted index of saved filters, keyed by the values of each filter's most selective list.

    Listings are joined on city, state and stage, so each is evaluated only against filters that
    reference one of those values or have no list criteria.
    """

    filters: DataFrame
    entries: LookupTable
    patterns: tuple[str, ...]

    @classmethod
    def build(cls, saved_filters: DataFrame) -> "FilterIndex":
        """Build the index. Filters with an invalid search pattern are excluded and match nothing."""
        filters, patterns = _validate_search_patterns(saved_filters)
        keys_by_list = (
            _join_keys(name, column) for name, column in _LIST_FILTER_COLUMNS.items()
        )
        join_keys = F.coalesce(*keys_by_list, F.array(F.lit(_WILDCARD)))
        criteria = F.struct(
            "ufs", "modalidades", "preco_min", "preco_max", "desconto_min", "pattern"
        )
        entries = filters.filter("search_valid").select(
            F.explode(join_keys).alias("_anchor"),
            "filter_id",
            criteria.alias("_filter"),
        )
        return cls(filters, LookupTable.measure(materialize(entries)), patterns)

    def match(self, listings: DataFrame, apply_price_filter: bool = True) -> DataFrame:
        """Return one row per matching filter and listing, with `filter_id` and the listing columns."""
        join_keys = F.array(
            *(
                _anchor(column, F.col(column))
                for column in _LIST_FILTER_COLUMNS.values()
            ),
            F.lit(_WILDCARD),
        )
        keyed_listings = listings.withColumn("_text", searchable_text()).withColumn(
            "_anchor", F.explode(join_keys)
        )
        criteria, price = F.col("_filter"), F.col("preco")
        is_match = _matches_list_filter(criteria["ufs"], "uf") & _matches_list_filter(
            criteria["modalidades"], "modalidade"
        )
        if apply_price_filter:
            out_of_range = (price < F.coalesce(criteria["preco_min"], F.lit(0.0))) | (
                price > criteria["preco_max"]
            )
            is_match &= ~F.coalesce(out_of_range, F.lit(False))
        min_discount = F.coalesce(criteria["desconto_min"], F.lit(0))
        is_match &= (min_discount <= 0) | (F.col("desconto") >= min_discount)
        # Spark compiles a literal pattern once, but recompiles a pattern from a column for every row.
        regex_matches = (
            F.when(criteria["pattern"] == pattern, F.col("_text").rlike(pattern))
            for pattern in self.patterns
        )
        is_match &= criteria["pattern"].isNull() | F.coalesce(
            *regex_matches, F.lit(False)
        )
        return (
            self.entries.join(keyed_listings, ["_anchor"])
            .filter(is_match)
            .select("filter_id", *listings.columns)
        )


def match_saved_filters(snapshot: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return each listing in a snapshot once per saved filter it matches."""
    return FilterIndex.build(saved_filters).match(snapshot, has_prices(snapshot))


def compute_saved_filter_kpis(
    snapshot: DataFrame, saved_filters: DataFrame
) -> DataFrame:
    """Compute listing KPIs for every saved filter, including filters with no matches."""
    index = FilterIndex.build(saved_filters)
    kpis = compute_listing_kpis(
        index.match(snapshot, has_prices(snapshot)), ["filter_id"]
    )
    return (
        index.filters.select("filter_id", "search_valid")
        .join(kpis, "filter_id", "left")
        .fillna({"listings": 0})
    )


def _anchor(column: str, value: Column) -> Column:
    return F.concat(F.lit(f"{column}="), value)


def _join_keys(list_name: str, column: str) -> Column:
    return F.when(
        F.size(list_name) > 0,
        F.transform(F.array_distinct(list_name), lambda value: _anchor(column, value)),
    )


def _matches_list_filter(allowed: Column, column: str) -> Column:
    return (
        allowed.isNull()
        | (F.size(allowed) == 0)
        | F.array_contains(allowed, F.col(column))
    )


def _validate_search_patterns(
    saved_filters: DataFrame,
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the filters with `pattern` and `search_valid` columns, and the distinct valid patterns.

    Spark has no error-tolerant regex match, and an invalid pattern fails the whole query, so each
    distinct pattern is validated with Java's regex compiler first.
    """
    filters = saved_filters.withColumn(
        "pattern", empty_to_null(F.lower(strip(F.col("busca"))))
    )
    patterns = sorted(filters.select("pattern").dropna().distinct().collect())
    valid_patterns = tuple(
        pattern
        for (pattern,) in patterns
        if is_valid_pattern(filters.sparkSession, pattern)
    )
    return (
        filters.withColumn(
            "search_valid",
            F.col("pattern").isNull() | F.col("pattern").isin(*valid_patterns),
        ),
        valid_patterns,
    )


def is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Return whether Spark accepts `pattern` as a regular expression."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True
