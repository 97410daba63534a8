"""Recommend current listings that are similar to user-selected assets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.descriptions import area_m2, bedrooms, property_kind
from lotledger.functions.numbers import clamp, positive_or_null
from lotledger.functions.text import all_non_empty, fold
from lotledger.history.changes import get_latest_state
from lotledger.operators.neighbours import AXES, find_nearest_neighbours
from lotledger.operators.ranking import top_per_key
from lotledger.schema import ASSET_KEY
from lotledger.sources.scratch import materialize

# Per scope: the columns that must match the selected asset, and the distance penalty if no narrower scope matches.
SCOPES = {
    "neighbourhood": (("kind", "uf", "cidade", "bairro"), 0.0),
    "city": (("kind", "uf", "cidade"), 0.15),
    "state": (("kind", "uf"), 0.6),
    "kind": (("kind",), 1.2),
    "nothing": ((), 3.0),
}

# A difference of one bedroom is weighted like a difference of about 20% in price or area.
_BEDROOM_WEIGHT = 0.2
_COORDINATE_EXTENT = 32.0
_DESCRIPTIVE_COLUMNS = ("uf", "cidade", "bairro", "descricao")


def find_similar_listings(
    selections: DataFrame,
    snapshot: DataFrame,
    assets: DataFrame,
    history: DataFrame,
    count: int = 5,
) -> DataFrame:
    """Return the `count` current listings most similar to each selected asset, even if that asset is delisted.

    Dissimilarity is the Euclidean distance over log price, log area and weighted bedroom count, plus
    the penalty of the narrowest matching scope in `SCOPES`. Results are exact because the nearest
    neighbour search runs in every scope. `similarity` is exp(-dissimilarity), so 1 is a perfect match.
    """
    listing_profiles = materialize(_build_feature_profiles(snapshot))
    selected_profiles = materialize(
        _build_feature_profiles(
            _get_selected_assets(selections, snapshot, assets, history)
        )
    )
    mean_exprs = (
        F.coalesce(F.round(F.avg(axis), 2), F.lit(0.0)).alias(axis) for axis in AXES
    )
    feature_means = listing_profiles.agg(*mean_exprs).first().asDict()

    probes, targets = (
        _explode_scopes(profiles.fillna(feature_means))
        for profiles in (selected_profiles, listing_profiles)
    )
    neighbours = find_nearest_neighbours(
        probes,
        targets.select(ASSET_KEY, "preco", "site"),
        ASSET_KEY,
        count,
        _COORDINATE_EXTENT,
    )
    suggestion_columns = F.col("neighbour")[ASSET_KEY].alias("suggested_imovel"), F.col(
        "neighbour.preco"
    ).alias("suggested_preco")
    match = F.struct(
        (F.col("distance") + F.col("charge")).alias("dissimilarity"), "shared"
    )
    candidates = neighbours.groupBy(ASSET_KEY, "preco", *suggestion_columns).agg(
        F.min(match).alias("match")
    )
    return top_per_key(
        candidates,
        [ASSET_KEY],
        ["match.dissimilarity", "suggested_imovel"],
        count,
        "suggestion_rank",
    ).select(
        ASSET_KEY,
        "suggestion_rank",
        "suggested_imovel",
        F.exp(-F.col("match.dissimilarity")).alias("similarity"),
        "match.shared",
        "preco",
        "suggested_preco",
    )


def _get_selected_assets(
    selections: DataFrame, snapshot: DataFrame, assets: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the current or last known attributes of each selected asset, dropping unknown assets."""
    attributes = F.struct(*_DESCRIPTIVE_COLUMNS)
    last_prices = get_latest_state(history.filter(F.col("preco") > 0)).select(
        ASSET_KEY, F.col("preco").alias("last_preco")
    )
    return (
        selections.select(ASSET_KEY)
        .distinct()
        .join(
            snapshot.select(ASSET_KEY, "preco", attributes.alias("listed")),
            ASSET_KEY,
            "left",
        )
        .join(assets.select(ASSET_KEY, attributes.alias("stored")), ASSET_KEY, "left")
        .join(last_prices, ASSET_KEY, "left")
        .withColumns(
            {
                "preco": F.coalesce(positive_or_null("preco"), "last_preco"),
                "known": F.coalesce("listed", "stored"),
            }
        )
        .dropna(subset="known")
        .select(ASSET_KEY, "preco", "known.*")
    )


def _build_feature_profiles(listings: DataFrame) -> DataFrame:
    description = F.col("descricao")
    coordinates = (
        F.log("preco"),
        F.log(area_m2(description)),
        _BEDROOM_WEIGHT * bedrooms(description),
    )
    return listings.select(
        ASSET_KEY,
        "preco",
        property_kind(description).alias("kind"),
        *(fold(F.col(name)).alias(name) for name in ("uf", "cidade", "bairro")),
        *(
            clamp(value, -_COORDINATE_EXTENT, _COORDINATE_EXTENT).alias(axis)
            for axis, value in zip(AXES, coordinates)
        ),
    )


def _explode_scopes(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per scope whose columns are non-empty, with a `site` in that scope's group."""

    def build_scope_struct(
        name: str, columns: tuple[str, ...], penalty: float
    ) -> Column:
        group = F.when(
            all_non_empty(F.lit(name), *columns), F.xxhash64(F.lit(name), *columns)
        )
        return F.struct(
            group.alias("group"),
            F.lit(name).alias("shared"),
            F.lit(penalty).alias("charge"),
        )

    exploded = profiles.select(
        "*",
        F.inline(
            F.array(*(build_scope_struct(name, *spec) for name, spec in SCOPES.items()))
        ),
    )
    site = F.struct("group", *AXES)
    return exploded.dropna(subset="group").select(
        ASSET_KEY, "preco", "shared", "charge", site.alias("site")
    )
