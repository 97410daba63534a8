WITH sightings AS (SELECT DISTINCT * FROM listing_snapshots)
SELECT observed_at, uf, count(*) AS listings,
    count(*) FILTER (modalidade = '1º Leilão') AS first_auction,
    count(*) FILTER (modalidade = '2º Leilão') AS second_auction,
    count(*) FILTER (modalidade = 'Licitação Aberta') AS open_tender,
    count(*) FILTER (modalidade = 'Venda Online') AS online_sale,
    count(*) FILTER (modalidade = 'Venda Direta') AS direct_sale,
    listings - first_auction - second_auction - open_tender - online_sale - direct_sale AS other_stage
FROM sightings
GROUP BY observed_at, uf
