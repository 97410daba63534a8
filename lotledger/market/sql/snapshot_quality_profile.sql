WITH sightings AS (SELECT DISTINCT * FROM listing_snapshots)
SELECT observed_at, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, count(*) FILTER (cell = '') AS empty_count, NULL::BIGINT AS negative_count
FROM sightings
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (uf, cidade, bairro, endereco, modalidade, descricao, link))
GROUP BY observed_at, column_name
UNION ALL
SELECT observed_at, column_name, count(*), count(*) - count(cell),
    count(DISTINCT cell), NULL, count(*) FILTER (cell < 0)
FROM sightings
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (preco, valor_avaliacao, desconto))
GROUP BY observed_at, column_name
