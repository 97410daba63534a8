WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), dropped AS (
    SELECT l.*, h.preco AS previous_preco
    FROM latest l
    ASOF JOIN price_history h ON l.numero_imovel = h.numero_imovel AND l.observed_at > h.observed_at
    WHERE l.preco < h.preco
), filters AS (
    SELECT *,
        lower(regexp_replace(coalesce(busca, ''), '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'))
            AS pattern,
        try(regexp_matches('', pattern)) IS NOT NULL AS search_valid
    FROM saved_filters
), matches AS (
    SELECT f.filter_id, l.*
    FROM filters f
    JOIN dropped l
        ON (coalesce(len(f.ufs), 0) = 0 OR list_contains(f.ufs, l.uf))
        AND (coalesce(len(f.cidades), 0) = 0 OR list_contains(f.cidades, l.cidade))
        AND (coalesce(len(f.modalidades), 0) = 0 OR list_contains(f.modalidades, l.modalidade))
        AND (l.preco IS NULL
            OR l.preco BETWEEN coalesce(f.preco_min, 0) AND coalesce(f.preco_max, 'infinity')
            OR NOT EXISTS (FROM latest WHERE preco > 0))
        AND (coalesce(f.desconto_min, 0) <= 0 OR coalesce(l.desconto, 0) >= f.desconto_min)
        AND f.search_valid
        AND CASE WHEN f.pattern = '' OR NOT f.search_valid THEN true
            ELSE regexp_matches(lower(concat(l.bairro, ' ', l.endereco)), f.pattern) END
)
SELECT filter_id, numero_imovel, previous_preco, preco, previous_preco - preco AS drop_brl,
    (row_number() OVER (PARTITION BY filter_id ORDER BY previous_preco - preco DESC, numero_imovel))::INT AS alert_rank,
    link
FROM matches
