WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), positions AS (
    SELECT * FROM geocode_cache
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uf, cidade, endereco ORDER BY geocoded_at DESC, entry_id DESC) = 1
)
SELECT numero_imovel,
    CASE WHEN entry_id IS NOT NULL THEN 'located'
        WHEN NOT coalesce(uf <> '' AND cidade <> '' AND endereco <> '', false) THEN 'no_address'
        WHEN EXISTS (FROM geocode_cache c WHERE c.uf = l.uf AND c.cidade = l.cidade AND c.endereco = l.endereco)
            THEN 'failed'
        ELSE 'unknown' END AS geocode_status,
    entry_id, lat, lon
FROM latest l
LEFT JOIN positions USING (uf, cidade, endereco)
