WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT numero_imovel, (row_number() OVER timeline)::INT AS point_no, observed_date, preco, valor_avaliacao
FROM price_history
WHERE numero_imovel IN (SELECT numero_imovel FROM latest WHERE uf IN ('RJ', 'SP') AND desconto >= 40)
WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
