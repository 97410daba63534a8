WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT numero_imovel, uf, preco, valor_avaliacao, desconto,
    100 * (valor_avaliacao - preco) / valor_avaliacao AS implied_desconto,
    CASE WHEN desconto IS NULL THEN 'missing'
        WHEN desconto - implied_desconto > 0.5 THEN 'overstated'
        WHEN desconto - implied_desconto < -0.5 THEN 'understated' END AS finding
FROM latest
WHERE preco > 0 AND valor_avaliacao > 0 AND finding IS NOT NULL
