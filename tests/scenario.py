"""Three days of test listings covering each type of asset change."""

from lotledger.schema import TRACKED_COLUMNS
from tests.support import make_listing

DEFAULT_OFFER = (100.0, 100.0, 0.0, "L1")

OFFERS_BY_DAY = {
    "steady": [DEFAULT_OFFER, DEFAULT_OFFER, DEFAULT_OFFER],
    "falling": [DEFAULT_OFFER, (60.0, 100.0, 40.0, "L2"), (50.0, 100.0, 50.0, "VD")],
    "reverting": [DEFAULT_OFFER, (90.0, 100.0, 0.0, "L1"), DEFAULT_OFFER],
    "returning": [DEFAULT_OFFER, None, DEFAULT_OFFER],
    "delisted": [DEFAULT_OFFER, None, None],
    "reappraised": [None, DEFAULT_OFFER, (100.0, 120.0, 0.0, "L1")],
    "priced_late": [
        (None, 100.0, None, "L1"),
        (None, 100.0, None, "L1"),
        (80.0, 100.0, None, "L1"),
    ],
    "blank": [(None, None, None, None)] * 3,
}
CHANGE_DAYS = {
    "steady": [1],
    "falling": [1, 2, 3],
    "reverting": [1, 2, 3],
    "returning": [1],
    "delisted": [1],
    "reappraised": [2, 3],
    "priced_late": [1, 3],
    "blank": [1],
}


def snapshot_rows(*days):
    """Return the snapshot rows for the given days. All links are null on day 3."""
    return [
        make_listing(
            asset_id,
            day,
            uf="SP",
            link=None if day == 3 else f"link {day}",
            **dict(zip(TRACKED_COLUMNS, offers[day - 1])),
        )
        for day in days
        for asset_id, offers in OFFERS_BY_DAY.items()
        if offers[day - 1]
    ]
