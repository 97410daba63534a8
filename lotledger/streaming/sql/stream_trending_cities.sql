WITH periods AS (
    SELECT *, picked_at::DATE - unnest(range(7))::INT AS period_start FROM (SELECT DISTINCT * FROM asset_lookups)
)
SELECT period_start, uf, cidade, count(*) AS lookups, max(picked_at) AS last_picked_at
FROM periods
JOIN asset_meta USING (numero_imovel)
WHERE uf IS NOT NULL AND cidade IS NOT NULL
GROUP BY ALL
