WITH sightings AS (SELECT DISTINCT * FROM listing_snapshots), marked AS (
    SELECT *, coalesce(observed_at >= lag(observed_at) OVER timeline + INTERVAL 96 HOUR, true) AS starts
    FROM sightings
    WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
), periods AS (
    SELECT *, count_if(starts) OVER (PARTITION BY numero_imovel ORDER BY observed_at) AS period_no FROM marked
)
SELECT numero_imovel, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS sightings, min(preco) AS min_preco,
    max(observed_at) + INTERVAL 96 HOUR > (SELECT max(observed_at) FROM listing_snapshots) AS is_open
FROM periods
GROUP BY numero_imovel, period_no
