WITH sightings AS (
    SELECT *, dense_rank() OVER (ORDER BY observed_at) AS run_no,
        observed_at = min(observed_at) OVER (PARTITION BY numero_imovel) AS is_first
    FROM (SELECT DISTINCT numero_imovel, observed_at, uf FROM listing_snapshots)
), events AS (
    SELECT s.observed_at, s.uf,
        CASE WHEN s.is_first THEN 'entered' WHEN p.run_no IS NULL THEN 'returned' ELSE 'stayed' END AS event
    FROM sightings s
    LEFT JOIN sightings p ON p.numero_imovel = s.numero_imovel AND p.run_no = s.run_no - 1
    UNION ALL
    SELECT r.observed_at, s.uf, 'departed'
    FROM sightings s
    JOIN (SELECT DISTINCT run_no, observed_at FROM sightings) r ON r.run_no = s.run_no + 1
    ANTI JOIN sightings n ON n.numero_imovel = s.numero_imovel AND n.run_no = r.run_no
)
SELECT observed_at, uf, count(*) FILTER (event <> 'departed') AS listed,
    count(*) FILTER (event = 'stayed') AS stayed, count(*) FILTER (event = 'returned') AS returned,
    count(*) FILTER (event = 'entered') AS entered, count(*) FILTER (event = 'departed') AS departed
FROM events
GROUP BY ALL
