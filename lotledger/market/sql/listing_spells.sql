WITH sightings AS (SELECT DISTINCT * FROM listing_snapshots), present AS (
    SELECT DISTINCT observed_at, uf FROM listing_snapshots
), paired AS (
    SELECT numero_imovel, observed_at, lag(observed_at) OVER timeline AS earlier_at, lag(uf) OVER timeline AS earlier_uf
    FROM sightings
    WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
), marked AS (
    SELECT *, earlier_at IS NULL OR EXISTS (
        FROM present p
        WHERE p.observed_at > s.earlier_at AND p.observed_at < s.observed_at
            AND (s.earlier_uf IS NULL OR p.uf = s.earlier_uf)
    ) AS starts
    FROM paired s
), spells AS (
    SELECT *, (count_if(starts) OVER (PARTITION BY numero_imovel ORDER BY observed_at))::INT AS spell_no FROM marked
)
SELECT numero_imovel, spell_no, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS sightings
FROM spells
GROUP BY ALL
