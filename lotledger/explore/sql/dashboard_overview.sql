WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), marked AS (
    SELECT *, desconto >= 30
        AND (preco IS NULL OR preco BETWEEN 0 AND 200000 OR NOT EXISTS (FROM latest WHERE preco > 0)) AS kept
    FROM latest
)
SELECT max(observed_at) AS updated_at, count(*) AS total_listings, count(DISTINCT uf) AS states,
    greatest(max(preco), 0) AS price_max,
    count(*) FILTER (kept) AS listings, avg(preco) FILTER (kept) AS mean_price,
    median(preco) FILTER (kept) AS median_price, avg(desconto) FILTER (kept) AS mean_discount
FROM marked
