WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), positions AS (
    SELECT * FROM geocode_cache
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uf, cidade, endereco ORDER BY geocoded_at DESC, entry_id DESC) = 1
), located AS (
    SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM latest JOIN positions USING (uf, cidade, endereco)
)
SELECT cells_per_degree,
    floor(lat * cells_per_degree)::BIGINT AS cell_y, floor(lon * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS listings, min(preco) AS min_price, median(preco) AS median_price, avg(desconto) AS mean_discount
FROM located
GROUP BY ALL
