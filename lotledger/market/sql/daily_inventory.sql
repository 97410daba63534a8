WITH assets AS (
    SELECT * FROM asset_meta WHERE first_seen <= last_seen
), calendar AS (
    SELECT uf, unnest((SELECT generate_series(min(first_seen), max(last_seen), INTERVAL 1 DAY) FROM assets))::DATE
        AS calendar_day
    FROM (SELECT DISTINCT uf FROM assets)
)
SELECT c.uf, calendar_day,
    count(*) FILTER (calendar_day BETWEEN first_seen AND last_seen) AS listed,
    count(*) FILTER (first_seen = calendar_day) AS added,
    count(*) FILTER (last_seen = calendar_day - 1) AS removed,
    count(*) FILTER (first_seen BETWEEN calendar_day - 27 AND calendar_day) AS added_28d
FROM calendar c
JOIN assets a ON c.uf IS NOT DISTINCT FROM a.uf
GROUP BY c.uf, calendar_day
