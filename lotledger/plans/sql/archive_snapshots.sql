WITH sightings AS (SELECT DISTINCT * FROM listing_snapshots)
SELECT *, observed_date = max(observed_date) OVER () AS is_latest
FROM sightings
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY observed_date)
