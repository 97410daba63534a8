WITH sightings AS (SELECT DISTINCT * FROM listing_snapshots)
SELECT uf, cidade, bairro, count(*) AS sightings_estimate
FROM sightings
WHERE uf <> '' AND cidade <> '' AND bairro <> ''
GROUP BY uf, cidade, bairro
QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()
