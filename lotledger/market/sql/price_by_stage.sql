SELECT numero_imovel,
    arg_min(preco, observed_at) FILTER (modalidade = '1º Leilão') AS first_auction_preco,
    arg_min(preco, observed_at) FILTER (modalidade = '2º Leilão') AS second_auction_preco,
    arg_min(preco, observed_at) FILTER (modalidade = 'Licitação Aberta') AS open_tender_preco,
    arg_min(preco, observed_at) FILTER (modalidade = 'Venda Online') AS online_sale_preco,
    arg_min(preco, observed_at) FILTER (modalidade = 'Venda Direta') AS direct_sale_preco,
    CASE WHEN arg_min(preco, observed_at) > 0
        THEN 100 * (arg_min(preco, observed_at) - arg_max(preco, observed_at)) / arg_min(preco, observed_at)
    END AS total_drop_percent
FROM price_history
GROUP BY ALL
