WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), positions AS (
    SELECT * FROM geocode_cache
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uf, cidade, endereco ORDER BY geocoded_at DESC, entry_id DESC) = 1
), located AS (
    SELECT * FROM latest JOIN positions USING (uf, cidade, endereco) WHERE preco > 0
), pairs AS (
    SELECT a.numero_imovel, b.numero_imovel AS neighbour_imovel, a.preco / b.preco AS price_ratio,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM located a
    JOIN located b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02 AND a.numero_imovel <> b.numero_imovel
)
SELECT numero_imovel,
    (row_number() OVER (PARTITION BY numero_imovel ORDER BY distance_m, neighbour_imovel))::INT AS neighbour_rank,
    neighbour_imovel, distance_m, price_ratio
FROM pairs
WHERE distance_m <= 2000
QUALIFY neighbour_rank <= 5
