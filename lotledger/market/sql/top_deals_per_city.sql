WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT uf, cidade,
    (row_number() OVER (PARTITION BY uf, cidade ORDER BY desconto DESC, preco, numero_imovel))::INT AS deal_rank,
    numero_imovel, preco, valor_avaliacao, desconto, modalidade, link
FROM latest
WHERE uf IS NOT NULL AND cidade IS NOT NULL AND preco > 0 AND desconto > 0
QUALIFY deal_rank <= 10
