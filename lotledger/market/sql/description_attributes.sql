WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT numero_imovel, nullif(regexp_extract(lower(descricao), '^\pL+'), '') AS property_kind,
    try_cast(replace(regexp_extract(lower(descricao), '(\d+([.,]\d+)?) m[²2]', 1), ',', '.') AS DOUBLE) AS area_m2,
    try_cast(regexp_extract(lower(descricao), '(^|\D)(\d{1,2}) quarto', 2) AS INT) AS bedrooms,
    CASE WHEN preco > 0 AND area_m2 > 0 THEN preco / area_m2 END AS price_per_m2
FROM latest
