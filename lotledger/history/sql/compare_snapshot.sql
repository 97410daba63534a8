WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), known AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) = 1
)
SELECT numero_imovel,
    CASE WHEN k.observed_at IS NULL THEN 'new'
        WHEN l.preco IS DISTINCT FROM k.preco
            OR l.valor_avaliacao IS DISTINCT FROM k.valor_avaliacao
            OR l.desconto IS DISTINCT FROM k.desconto
            OR l.modalidade IS DISTINCT FROM k.modalidade THEN 'changed'
        ELSE 'unchanged' END AS status,
    l.preco, l.valor_avaliacao, l.desconto, l.modalidade,
    k.preco AS preco_prev, k.valor_avaliacao AS valor_avaliacao_prev, k.desconto AS desconto_prev,
    k.modalidade AS modalidade_prev, k.observed_at AS observed_at_prev
FROM latest l
LEFT JOIN known k USING (numero_imovel)
