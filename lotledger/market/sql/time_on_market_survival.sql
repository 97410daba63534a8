WITH assets AS (
    SELECT uf, (last_seen - first_seen)::INT AS days_listed, last_seen < max(last_seen) OVER (PARTITION BY uf) AS gone,
        count(*) OVER (PARTITION BY uf ORDER BY last_seen - first_seen DESC) AS at_risk
    FROM asset_meta
    WHERE first_seen <= last_seen
), durations AS (
    SELECT uf, days_listed, at_risk, count(*) FILTER (gone) AS delisted, count(*) FILTER (NOT gone) AS still_listed
    FROM assets
    GROUP BY ALL
)
SELECT *, product(1 - delisted / at_risk) OVER (PARTITION BY uf ORDER BY days_listed) AS survival FROM durations
