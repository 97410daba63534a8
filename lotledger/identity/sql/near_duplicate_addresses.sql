WITH folded AS (
    SELECT numero_imovel, uf, cidade,
        trim(regexp_replace(strip_accents(lower(endereco)), '[^a-z0-9]+', ' ', 'g')) AS address,
        regexp_extract_all(address, '[0-9]+') AS numbers
    FROM asset_meta
    WHERE address <> ''
)
SELECT a.numero_imovel AS imovel_a, b.numero_imovel AS imovel_b, uf, cidade,
    levenshtein(a.address, b.address)::INT AS edit_distance
FROM folded a
JOIN folded b USING (uf, cidade, numbers)
WHERE a.numero_imovel < b.numero_imovel AND edit_distance IN (1, 2)
