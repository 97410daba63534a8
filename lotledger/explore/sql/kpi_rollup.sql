WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT ['neighbourhood', 'city', 'state', 'country'][bit_count(grouping(uf, cidade, bairro)) + 1] AS area_level,
    uf, cidade, bairro, count(*) AS listings,
    avg(preco) AS mean_price, median(preco) AS median_price, avg(desconto) AS mean_discount
FROM latest
GROUP BY ROLLUP (uf, cidade, bairro)
