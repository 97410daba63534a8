WITH sightings AS (SELECT DISTINCT * FROM listing_snapshots)
SELECT observed_date, uf, count(*) AS sightings, count(preco) AS priced, avg(preco) AS mean_price,
    min(preco) AS min_price, max(preco) AS max_price, avg(desconto) AS mean_discount
FROM sightings
GROUP BY ALL
