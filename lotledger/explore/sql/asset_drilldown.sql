WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT numero_imovel, (count(h.observed_at) OVER (PARTITION BY numero_imovel ORDER BY h.observed_at))::INT AS step_no,
    h.observed_date, h.preco, h.valor_avaliacao, h.desconto, h.modalidade,
    l.uf, l.cidade, l.bairro, l.endereco, l.descricao, l.link,
    l.preco AS current_preco, l.valor_avaliacao AS current_valor_avaliacao,
    l.desconto AS current_desconto, l.modalidade AS current_modalidade
FROM latest l
LEFT JOIN price_history h USING (numero_imovel)
WHERE numero_imovel IN (SELECT numero_imovel FROM asset_lookups)
