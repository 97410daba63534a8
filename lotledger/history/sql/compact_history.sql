WITH marked AS (
    SELECT *, (row_number() OVER timeline = 1
        OR preco IS DISTINCT FROM lag(preco) OVER timeline
        OR valor_avaliacao IS DISTINCT FROM lag(valor_avaliacao) OVER timeline
        OR desconto IS DISTINCT FROM lag(desconto) OVER timeline
        OR modalidade IS DISTINCT FROM lag(modalidade) OVER timeline) AS starts
    FROM price_history
    WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
), stretches AS (
    SELECT *, count_if(starts) OVER (PARTITION BY numero_imovel ORDER BY observed_at) AS stretch FROM marked
)
SELECT * EXCLUDE (starts, stretch), count(*) OVER (PARTITION BY numero_imovel, stretch) - 1 AS removed_rows
FROM stretches
QUALIFY starts
