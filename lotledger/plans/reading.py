"""Read-only queries and reports on the data published by the daily job."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.explore import details, facets
from lotledger.explore.filters import ListingFilter, filter_listings
from lotledger.market.lifecycle import EVENT_KINDS, build_lifecycle_events
from lotledger.plans.refresh import get_fetched_states
from lotledger.plans.tracking import (
    CURRENT_STATE,
    RELEASED_SNAPSHOT_KEY,
    get_archive,
    get_current_release,
)
from lotledger.schema import ASSET_KEY
from lotledger.sources.store import Store

log = logging.getLogger(__name__)

NO_HISTORY_MESSAGE = "This asset has no history yet."


class PublishedStore:
    """A view of the store in `folder`, pinned to one version. Reopen it to see later commits.

    With `untracked`, the latest archived snapshot is used instead of the released one. Notices are logged as warnings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, untracked: bool = False
    ) -> None:
        self.store = Store(spark, folder).pinned()
        self.release = get_current_release(self.store)
        self.snapshot = (
            get_archive(self.store).latest() if untracked else self.release.snapshot
        )
        if not untracked and RELEASED_SNAPSHOT_KEY not in self.store.marker().notes:
            log.warning("No run has been published in %s.", folder)

    def filter_choices(self, states: Sequence[str] = ()) -> DataFrame:
        """Return sorted filter options: all states, all sale stages, and the cities in `states` (default: all)."""
        return facets.filter_choices(self.snapshot, states)

    def listings(self, listing_filter: ListingFilter = ListingFilter()) -> DataFrame:
        """Return the listings that match the filter. Only these can be selected for a drilldown."""
        filtered_df = filter_listings(self.snapshot, listing_filter)
        if filtered_df.isEmpty() and not self.snapshot.isEmpty():
            log.warning("No listing passes the filter.")
        return filtered_df

    def drilldown(
        self,
        selection: DataFrame | Sequence[str] | None = None,
        listing_filter: ListingFilter = ListingFilter(),
    ) -> DataFrame:
        """Return current details and timelines for the selected assets (default: all) that match the filter.

        An asset without history gets a single row with `step_no` 0 and a `notice`.
        """
        filtered_df = self.listings(listing_filter)
        if not isinstance(selection, DataFrame):
            selection = (
                filtered_df
                if selection is None
                else filtered_df.filter(F.col(ASSET_KEY).isin(list(selection)))
            )
        timelines = details.asset_drilldown(
            filtered_df, self.release.history, selection
        )
        return timelines.withColumn(
            "notice", F.when(F.col("step_no") == 0, NO_HISTORY_MESSAGE)
        )

    def timeline(self, asset_id: str) -> DataFrame:
        """Return an asset's changes, oldest first, with display labels as column names."""
        timeline = details.get_asset_timeline(
            self.release.history, asset_id, labelled=True
        )
        if timeline.isEmpty():
            log.warning(NO_HISTORY_MESSAGE)
        return timeline

    def events(self, kinds: Sequence[str] = EVENT_KINDS) -> DataFrame:
        """Return stage transitions, price drops and delistings, optionally restricted to `kinds`."""
        return build_lifecycle_events(
            *self.release,
            self.store.read(CURRENT_STATE),
            get_fetched_states(self.store),
            kinds
        )
