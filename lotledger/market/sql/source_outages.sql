WITH expected AS (
    SELECT uf, unnest((SELECT list(DISTINCT observed_at) FROM listing_snapshots)) AS observed_at FROM state_sources
), counted AS (
    SELECT uf, observed_at, count(DISTINCT numero_imovel) AS listings
    FROM expected
    LEFT JOIN listing_snapshots USING (uf, observed_at)
    GROUP BY ALL
), stretches AS (
    SELECT *, lag(listings) OVER runs AS earlier, lead(listings) OVER runs AS later,
        count_if(listings > 0) OVER runs AS stretch
    FROM counted
    WINDOW runs AS (PARTITION BY uf ORDER BY observed_at)
)
SELECT uf, min(observed_at) AS first_missing_at, max(observed_at) AS last_missing_at, count(*) AS missed_runs,
    nullif(max(earlier), 0) AS listings_before, nullif(max(later), 0) AS listings_after
FROM stretches
WHERE listings = 0
GROUP BY uf, stretch
