"""Result tables, detail cards and per-asset timelines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.explore.filters import ListingFilter, filter_listings
from lotledger.functions.display import money_text, percent_text, time_text
from lotledger.functions.text import null_to_empty
from lotledger.history.timeline import with_timeline_measures, profile_asset_groups
from lotledger.operators.ordered import lead_struct, position
from lotledger.operators.skew import lookup_join
from lotledger.schema import DESCRIPTIVE_COLUMNS, ASSET_KEY, TRACKED_COLUMNS
from lotledger.sources.scratch import materialize

# Result table columns mapped to their display labels.
TABLE_LABELS = {
    "numero_imovel": "Nº",
    "uf": "UF",
    "cidade": "Cidade",
    "bairro": "Bairro",
    "endereco": "Endereço",
    "preco_text": "Preço (R$)",
    "avaliacao_text": "Avaliação (R$)",
    "desconto_text": "Desconto (%)",
    "modalidade": "Modalidade",
    "link": "Link",
}
# Asset timeline columns mapped to their display labels.
TIMELINE_LABELS = {
    "observed_date": "Data",
    "preco": "Preço",
    "valor_avaliacao": "Avaliação",
    "desconto": "Desconto",
    "modalidade": "Modalidade",
}


def build_listing_table(listings: DataFrame, labelled: bool = False) -> DataFrame:
    """Build the result table with formatted numbers. If `labelled`, rename columns to their display labels."""
    table = listings.withColumns(_formatted_number_columns(grouped=False)).select(
        *TABLE_LABELS
    )
    return table.withColumnsRenamed(TABLE_LABELS) if labelled else table


def build_listing_cards(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each listing's formatted detail card fields, followed by `extra_columns` unchanged."""
    card_columns = {
        "place_text": F.concat(
            null_to_empty("cidade"), F.lit(" / "), null_to_empty("uf")
        ),
        "address_text": F.concat(
            null_to_empty("endereco"), F.lit(" — "), null_to_empty("bairro")
        ),
        **_formatted_number_columns(grouped=True),
        "updated_text": time_text(F.col("observed_at")),
    }
    return listings.withColumns(card_columns).select(
        ASSET_KEY, *card_columns, *extra_columns
    )


def get_asset_timeline(
    history: DataFrame, asset_id: str, labelled: bool = False
) -> DataFrame:
    """Return an asset's change history, oldest first. The `asset_id` predicate is pushed down to the scan."""
    timeline = (
        history.filter(F.col(ASSET_KEY) == asset_id)
        .orderBy("observed_at")
        .select(*TIMELINE_LABELS)
    )
    return timeline.withColumnsRenamed(TIMELINE_LABELS) if labelled else timeline


def price_series(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Return each listing's price and appraisal time series, with one chart point per history row."""
    groups = profile_asset_groups(history)
    points = with_timeline_measures(
        lookup_join(history, listings.select(ASSET_KEY), [ASSET_KEY]),
        groups,
        point_no=position(),
    )
    return points.select(
        ASSET_KEY,
        F.col("point_no").cast("int"),
        "observed_date",
        "preco",
        "valor_avaliacao",
    )


def lookup_assets(snapshot: DataFrame, selected_assets: DataFrame) -> DataFrame:
    """Return the snapshot rows for the selected assets."""
    return snapshot.join(selected_assets.select(ASSET_KEY).distinct(), ASSET_KEY)


def asset_drilldown(
    snapshot: DataFrame,
    history: DataFrame,
    selected_assets: DataFrame,
    listing_filter: ListingFilter | None = None,
) -> DataFrame:
    """Return the current details and full timeline of each selected asset that matches `listing_filter`.

    An asset with no history gets a single row with `step_no` 0.
    """
    snapshot = filter_listings(snapshot, listing_filter) if listing_filter else snapshot
    current_aliases = {name: f"current_{name}" for name in TRACKED_COLUMNS}
    selected_listings = lookup_assets(snapshot, selected_assets).select(
        ASSET_KEY, *DESCRIPTIVE_COLUMNS, *TRACKED_COLUMNS
    )
    details = materialize(selected_listings.withColumnsRenamed(current_aliases))

    # Prepend a null placeholder row to each timeline; it is kept only if the asset has no history.
    groups = profile_asset_groups(history)
    padded_history = groups.join(
        history.unionByName(details.select(ASSET_KEY), allowMissingColumns=True),
        details.select(ASSET_KEY),
    )
    timelines = with_timeline_measures(
        padded_history, groups, place=position(), after=lead_struct("observed_at")
    )
    return groups.join(
        timelines.filter((F.col("place") > 1) | F.col("after").isNull()), details
    ).select(
        ASSET_KEY,
        (F.col("place") - 1).cast("int").alias("step_no"),
        "observed_date",
        *TRACKED_COLUMNS,
        *DESCRIPTIVE_COLUMNS,
        *current_aliases.values(),
    )


def _formatted_number_columns(grouped: bool) -> dict[str, Column]:
    return {
        "preco_text": money_text(F.col("preco"), grouped),
        "avaliacao_text": money_text(F.col("valor_avaliacao"), grouped),
        "desconto_text": percent_text(F.col("desconto")),
    }
