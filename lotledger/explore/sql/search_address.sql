WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), searches (search_no, pattern) AS (
    VALUES (1, 'centro rua'), (2, 'av.'), (3, 'são'), (4, 'jardim|parque'), (5, 'apto [1-3]0')
)
SELECT search_no, numero_imovel, uf, cidade, bairro, endereco, preco
FROM searches
JOIN latest ON regexp_matches(lower(concat(bairro, ' ', endereco)), pattern)
