"""Data quality checks for missing, inconsistent and outlying source values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import percent_of
from lotledger.operators.skew import Groups
from lotledger.operators.summaries import summarize
from lotledger.schema import ASSET_KEY, LISTING_COLUMNS, NUMERIC_COLUMNS
from lotledger.sources.scratch import materialize
from lotledger.sources.snapshots import sightings

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Count rows, nulls, exact distinct values, and empty strings or negative numbers per snapshot and column."""
    columns = [name for name in LISTING_COLUMNS if name != ASSET_KEY]
    unpivot_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            (
                F.lit(None).cast("string") if name in NUMERIC_COLUMNS else F.col(name)
            ).alias("text"),
            (
                F.col(name) if name in NUMERIC_COLUMNS else F.lit(None).cast("double")
            ).alias("number"),
        )
        for name in columns
    )
    value_counts = (
        sightings(snapshots, *columns)
        .select("observed_at", F.inline(F.array(*unpivot_structs)))
        .groupBy("observed_at", "column_name", "text", "number")
        .agg(F.count("*").alias("rows"))
    )

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_null = F.col("text").isNull() & F.col("number").isNull()
    is_numeric = F.col("column_name").isin(*NUMERIC_COLUMNS)
    return value_counts.groupBy("observed_at", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.when(~is_numeric, count_rows_where(F.col("text") == "")).alias("empty_count"),
        F.when(is_numeric, count_rows_where(F.col("number") < 0)).alias(
            "negative_count"
        ),
    )


def find_inconsistent_discounts(
    snapshot: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Return listings whose published discount is `missing`, `overstated` or `understated`."""
    appraisal = F.col("valor_avaliacao")
    implied_discount = percent_of(appraisal - F.col("preco"), appraisal)
    discount_diff = F.col("desconto") - implied_discount
    finding = (
        F.when(F.col("desconto").isNull(), "missing")
        .when(discount_diff > tolerance, "overstated")
        .when(discount_diff < -tolerance, "understated")
    )
    eligible = snapshot.filter((F.col("preco") > 0) & (appraisal > 0))
    findings = eligible.select(
        ASSET_KEY,
        "uf",
        *NUMERIC_COLUMNS,
        implied_discount.alias("implied_desconto"),
        finding.alias("finding")
    )
    return findings.dropna(subset="finding")


def find_price_outliers(
    snapshot: DataFrame, max_z_score: float = 3.5, min_listings: int = 10
) -> DataFrame:
    """Detect price outliers within each city using the modified z-score of the log price."""
    city_keys = ["uf", "cidade"]
    prices = snapshot.dropna(subset=city_keys).filter(F.col("preco") > 0)
    prices = materialize(
        prices.select(ASSET_KEY, *city_keys, "preco", F.log("preco").alias("log_price"))
    )
    city_groups = Groups.measure(prices, city_keys)

    city_medians = summarize(
        prices, city_keys, counts={"listings": "*"}, medians={"level": "log_price"}
    )
    deviation = F.col("log_price") - F.col("level")
    with_medians = city_groups.join(
        prices, city_medians.filter(F.col("listings") >= min_listings)
    )
    city_mads = summarize(
        with_medians.withColumn("gap", F.abs(deviation)),
        [*city_keys, "level"],
        medians={"spread": "gap"},
    )

    z_score = F.try_divide(_NORMAL_MAD * deviation, F.col("spread"))
    outliers = city_groups.join(prices, city_mads).filter(F.abs(z_score) > max_z_score)
    return outliers.select(
        ASSET_KEY,
        *city_keys,
        "preco",
        F.exp("level").alias("typical_preco"),
        z_score.alias("robust_score")
    )
