SELECT numero_imovel, observed_at, modalidade, lag(preco) OVER timeline AS previous_preco, preco,
    previous_preco - preco AS drop_brl, 100 * drop_brl / nullif(previous_preco, 0) AS drop_percent
FROM price_history
WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
QUALIFY preco < previous_preco
