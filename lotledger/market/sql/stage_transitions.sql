SELECT numero_imovel, observed_at, lag(modalidade) OVER timeline AS from_stage, modalidade AS to_stage,
    lag(preco) OVER timeline AS preco_before, preco AS preco_after
FROM price_history
WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
QUALIFY row_number() OVER timeline > 1 AND from_stage IS DISTINCT FROM to_stage
