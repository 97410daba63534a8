WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT * REPLACE (
    nullif(numero_imovel, '') AS numero_imovel, nullif(cidade, '') AS cidade, nullif(bairro, '') AS bairro,
    nullif(endereco, '') AS endereco, nullif(modalidade, '') AS modalidade,
    nullif(descricao, '') AS descricao, nullif(link, '') AS link)
FROM latest
WHERE uf IN ('SP', 'RJ', 'MG') AND desconto >= 20
    AND (preco IS NULL OR preco >= 0 OR NOT EXISTS (FROM latest WHERE preco > 0))
