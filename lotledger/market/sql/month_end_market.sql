WITH months AS (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', first_seen), last_seen, INTERVAL 1 MONTH)))
        AS month_end
    FROM asset_meta
), listed AS (
    SELECT month_end, uf, preco, desconto
    FROM months m
    LEFT JOIN price_history h ON m.numero_imovel = h.numero_imovel AND h.observed_date <= month_end
    WHERE month_end BETWEEN first_seen AND last_seen
    QUALIFY row_number() OVER (PARTITION BY m.numero_imovel, month_end ORDER BY h.observed_at DESC) = 1
)
SELECT month_end, uf, count(*) AS listings, count(preco) AS priced,
    avg(preco) AS mean_price, median(preco) AS median_price, avg(desconto) AS mean_discount
FROM listed
GROUP BY ALL
