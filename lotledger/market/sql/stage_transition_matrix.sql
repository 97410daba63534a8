WITH stays AS (
    SELECT *, lag(preco) OVER timeline AS preco_before
    FROM price_history
    WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
    QUALIFY row_number() OVER timeline = 1 OR modalidade IS DISTINCT FROM lag(modalidade) OVER timeline
), moves AS (
    SELECT lag(modalidade) OVER in_order AS from_stage, modalidade AS to_stage,
        observed_date - lag(observed_date) OVER in_order AS days,
        CASE WHEN preco > 0 AND preco_before > 0 THEN preco / preco_before END AS ratio
    FROM stays
    WINDOW in_order AS (PARTITION BY numero_imovel ORDER BY observed_at)
    QUALIFY row_number() OVER in_order > 1
)
SELECT from_stage, to_stage, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS move_share,
    median(days) AS median_days, median(ratio) AS median_price_ratio
FROM moves
GROUP BY from_stage, to_stage
