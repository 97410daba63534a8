WITH RECURSIVE folded AS (
    SELECT numero_imovel, nullif(link, '') AS link,
        nullif(trim(regexp_replace(strip_accents(lower(uf)), '[^a-z0-9]+', ' ', 'g')), '') AS uf,
        nullif(trim(regexp_replace(strip_accents(lower(cidade)), '[^a-z0-9]+', ' ', 'g')), '') AS cidade,
        nullif(trim(regexp_replace(strip_accents(lower(endereco)), '[^a-z0-9]+', ' ', 'g')), '') AS endereco
    FROM asset_meta
), ties AS (
    SELECT a.numero_imovel AS here, b.numero_imovel AS there FROM folded a JOIN folded b USING (uf, cidade, endereco)
    UNION
    SELECT a.numero_imovel, b.numero_imovel FROM folded a JOIN folded b USING (link)
), reached AS (
    SELECT numero_imovel, numero_imovel AS member FROM asset_meta
    UNION
    SELECT numero_imovel, there FROM reached JOIN ties ON member = here
)
SELECT r.numero_imovel, min(member) AS group_imovel, count(*) AS group_size,
    min(first_seen) AS group_first_seen, max(last_seen) AS group_last_seen
FROM reached r
JOIN asset_meta a ON a.numero_imovel = member
GROUP BY ALL
