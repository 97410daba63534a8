WITH volumes AS (
    SELECT observed_at, uf, count(DISTINCT numero_imovel) AS listings FROM listing_snapshots GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT avg(listings) FROM volumes e
        WHERE e.uf IS NOT DISTINCT FROM v.uf AND v.observed_at::DATE - e.observed_at::DATE BETWEEN 1 AND 7
    ) AS usual_listings
    FROM volumes v
)
SELECT *,
    CASE WHEN listings / usual_listings < 0.75 THEN 'shrunk'
        WHEN listings / usual_listings > 1.25 THEN 'swollen' END AS finding
FROM compared
