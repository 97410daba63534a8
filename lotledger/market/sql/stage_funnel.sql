WITH one AS (
    SELECT numero_imovel, min(observed_at) AS one_at FROM price_history WHERE modalidade = '1º Leilão' GROUP BY ALL
), two AS (
    SELECT numero_imovel, min(observed_at) AS two_at
    FROM price_history JOIN one USING (numero_imovel)
    WHERE modalidade = '2º Leilão' AND observed_at > one_at
    GROUP BY ALL
), three AS (
    SELECT numero_imovel, min(observed_at) AS three_at
    FROM price_history JOIN two USING (numero_imovel)
    WHERE modalidade = 'Venda Direta' AND observed_at > two_at
    GROUP BY ALL
)
SELECT uf, count(one_at) AS first_auction, count(two_at) AS second_auction, count(three_at) AS direct_sale,
    median(two_at::DATE - one_at::DATE) AS median_days_to_second,
    median(three_at::DATE - two_at::DATE) AS median_days_to_direct
FROM one
LEFT JOIN two USING (numero_imovel)
LEFT JOIN three USING (numero_imovel)
LEFT JOIN asset_meta USING (numero_imovel)
GROUP BY ALL
