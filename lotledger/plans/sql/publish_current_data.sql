WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), prices AS (
    SELECT numero_imovel, preco < lag(preco) OVER (PARTITION BY numero_imovel ORDER BY observed_at) AS is_cut
    FROM (
        SELECT numero_imovel, observed_at, preco FROM price_history
        WHERE observed_at < (SELECT max(observed_at) FROM latest)
        UNION ALL
        SELECT numero_imovel, observed_at, preco FROM latest
    )
    WHERE preco IS NOT NULL
), cuts AS (
    SELECT numero_imovel, count(*) AS cuts FROM prices WHERE is_cut GROUP BY ALL
)
SELECT numero_imovel, l.uf, l.cidade, l.bairro, l.endereco, preco, valor_avaliacao, desconto, modalidade,
    l.descricao, l.link, observed_at, observed_date,
    (observed_date - coalesce(a.first_seen, observed_date))::INT AS days_listed,
    coalesce(cuts, 0) AS price_cuts
FROM latest l
LEFT JOIN asset_meta a USING (numero_imovel)
LEFT JOIN cuts USING (numero_imovel)
