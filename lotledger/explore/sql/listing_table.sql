WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT numero_imovel, uf, cidade, bairro, endereco,
    printf('R$ %.0f', preco) AS preco_text, printf('R$ %.0f', valor_avaliacao) AS avaliacao_text,
    printf('%.0f%%', desconto) AS desconto_text, modalidade, link
FROM latest
WHERE uf IN ('RJ', 'SP') AND cidade = 'PORTO DE JURAMBÉ'
    AND modalidade IN ('2º Leilão', 'Venda Online', 'Venda Direta')
    AND (preco IS NULL OR preco BETWEEN 50000 AND 300000 OR NOT EXISTS (FROM latest WHERE preco > 0))
