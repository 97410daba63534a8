WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), updates AS (
    SELECT l.numero_imovel, l.uf, l.cidade, l.bairro, l.endereco, l.descricao, l.link,
        coalesce(a.first_seen, min(l.observed_date) OVER (PARTITION BY l.numero_imovel)) AS first_seen,
        l.observed_date AS last_seen
    FROM latest l
    LEFT JOIN asset_meta a USING (numero_imovel)
    WHERE a.last_seen IS NULL OR l.observed_date >= a.last_seen
    QUALIFY row_number() OVER (PARTITION BY l.numero_imovel ORDER BY l.observed_at DESC) = 1
), merged AS (
    SELECT * FROM updates
    UNION ALL
    SELECT * FROM asset_meta ANTI JOIN updates USING (numero_imovel)
)
SELECT * FROM merged
