WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), known AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) = 1
), appended AS (
    SELECT l.*
    FROM latest l
    LEFT JOIN known k USING (numero_imovel)
    LEFT JOIN asset_meta a USING (numero_imovel)
    WHERE (a.last_seen IS NULL OR l.observed_date >= a.last_seen)
        AND (k.observed_at IS NULL OR l.observed_at > k.observed_at AND (
            l.preco IS DISTINCT FROM k.preco
            OR l.valor_avaliacao IS DISTINCT FROM k.valor_avaliacao
            OR l.desconto IS DISTINCT FROM k.desconto
            OR l.modalidade IS DISTINCT FROM k.modalidade))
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
), history AS (
    SELECT numero_imovel, observed_at FROM price_history
    UNION ALL
    SELECT numero_imovel, observed_at FROM appended
)
SELECT numero_imovel, link, first_seen, last_seen,
    count(observed_at) AS history_rows, max(observed_at) AS last_change_at
FROM merged
LEFT JOIN history USING (numero_imovel)
GROUP BY ALL
