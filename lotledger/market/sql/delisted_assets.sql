WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), known AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) = 1
), failed AS (
    SELECT uf FROM state_sources ANTI JOIN latest USING (uf)
)
SELECT numero_imovel, uf, cidade, first_seen, last_seen, (last_seen - first_seen)::INT AS days_listed,
    preco AS last_preco, modalidade AS last_modalidade
FROM asset_meta
ANTI JOIN latest USING (numero_imovel)
ANTI JOIN failed USING (uf)
LEFT JOIN known USING (numero_imovel)
WHERE EXISTS (FROM latest)
