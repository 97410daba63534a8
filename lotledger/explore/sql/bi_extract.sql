WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), prices AS (
    SELECT *, preco < lag(preco) OVER (PARTITION BY numero_imovel ORDER BY observed_at) AS is_cut
    FROM (
        SELECT numero_imovel, observed_at, preco FROM price_history
        WHERE observed_at < (SELECT max(observed_at) FROM latest)
        UNION ALL
        SELECT numero_imovel, observed_at, preco FROM latest
    )
    WHERE preco IS NOT NULL
), records AS (
    SELECT numero_imovel, arg_min(preco, observed_at) AS first_preco, min(preco) AS min_preco,
        max(preco) AS max_preco, count(*) FILTER (is_cut) AS cuts
    FROM prices
    GROUP BY ALL
)
SELECT numero_imovel, l.uf, l.cidade, preco, valor_avaliacao, desconto, modalidade,
    coalesce(a.first_seen, observed_date) AS first_seen,
    (observed_date - coalesce(a.first_seen, observed_date))::INT AS days_listed,
    first_preco, min_preco, max_preco, coalesce(cuts, 0) AS price_cuts,
    CASE WHEN first_preco > 0 THEN 100 * (preco - first_preco) / first_preco END AS change_percent
FROM latest l
LEFT JOIN asset_meta a USING (numero_imovel)
LEFT JOIN records USING (numero_imovel)
