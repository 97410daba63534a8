WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT filter_id, cidade, count(*) AS listings,
    (row_number() OVER (PARTITION BY filter_id ORDER BY cidade))::INT AS sort_position
FROM saved_filters
JOIN latest ON coalesce(len(ufs), 0) = 0 OR list_contains(ufs, uf)
WHERE cidade IS NOT NULL
GROUP BY filter_id, cidade
