WITH findings AS (
    SELECT numero_imovel, 'no_asset_row' AS problem, observed_at
    FROM price_history ANTI JOIN asset_meta USING (numero_imovel)
    UNION ALL
    SELECT numero_imovel, 'no_history', NULL FROM asset_meta ANTI JOIN price_history USING (numero_imovel)
    UNION ALL
    SELECT numero_imovel, 'dates_reversed', NULL FROM asset_meta WHERE last_seen < first_seen
    UNION ALL
    SELECT numero_imovel, 'before_first_seen', observed_at
    FROM price_history JOIN asset_meta USING (numero_imovel) WHERE observed_date < first_seen
    UNION ALL
    SELECT numero_imovel, 'after_last_seen', observed_at
    FROM price_history JOIN asset_meta USING (numero_imovel) WHERE observed_date > last_seen
    UNION ALL
    SELECT numero_imovel, 'no_change', observed_at
    FROM price_history
    WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
    QUALIFY NOT (row_number() OVER timeline = 1
        OR preco IS DISTINCT FROM lag(preco) OVER timeline
        OR valor_avaliacao IS DISTINCT FROM lag(valor_avaliacao) OVER timeline
        OR desconto IS DISTINCT FROM lag(desconto) OVER timeline
        OR modalidade IS DISTINCT FROM lag(modalidade) OVER timeline)
)
SELECT numero_imovel, problem, count(observed_at) AS history_rows FROM findings GROUP BY ALL
