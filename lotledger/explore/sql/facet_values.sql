WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), choices AS (
    SELECT 'uf' AS facet, uf AS facet_value FROM latest
    UNION ALL
    SELECT 'modalidade', modalidade FROM latest
)
SELECT facet, facet_value, count(*) AS listings,
    (row_number() OVER (PARTITION BY facet ORDER BY facet_value))::INT AS sort_position
FROM choices
WHERE facet_value IS NOT NULL
GROUP BY facet, facet_value
