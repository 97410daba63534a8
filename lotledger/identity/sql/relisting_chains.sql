WITH RECURSIVE assets AS (
    SELECT * FROM asset_meta WHERE first_seen <= last_seen
), candidates AS (
    SELECT a.numero_imovel, b.numero_imovel AS previous_imovel, a.first_seen - b.last_seen AS gap
    FROM assets a JOIN assets b USING (link)
    WHERE link <> ''
    UNION
    SELECT a.numero_imovel, b.numero_imovel, a.first_seen - b.last_seen
    FROM assets a JOIN assets b USING (uf, cidade, endereco)
    WHERE uf <> '' AND cidade <> '' AND endereco <> ''
), links AS (
    SELECT * FROM candidates
    WHERE gap BETWEEN 1 AND 90
    QUALIFY row_number() OVER (PARTITION BY numero_imovel ORDER BY gap, previous_imovel) = 1
), chains AS (
    SELECT numero_imovel, NULL::TEXT AS previous_imovel, numero_imovel AS origin_imovel, 0 AS relistings
    FROM assets ANTI JOIN links USING (numero_imovel)
    UNION ALL
    SELECT l.numero_imovel, l.previous_imovel, c.origin_imovel, c.relistings + 1
    FROM chains c JOIN links l ON l.previous_imovel = c.numero_imovel
)
SELECT c.*, (a.last_seen - o.first_seen)::INT AS total_days
FROM chains c
JOIN assets a ON a.numero_imovel = c.numero_imovel
JOIN assets o ON o.numero_imovel = c.origin_imovel
