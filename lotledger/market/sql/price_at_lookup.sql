SELECT l.*, h.observed_at AS valid_from, h.preco, h.desconto, h.modalidade, n.observed_at AS next_change_at
FROM (SELECT DISTINCT * FROM asset_lookups) l
ASOF LEFT JOIN price_history h ON l.numero_imovel = h.numero_imovel AND l.picked_at >= h.observed_at
ASOF LEFT JOIN price_history n ON l.numero_imovel = n.numero_imovel AND l.picked_at < n.observed_at
