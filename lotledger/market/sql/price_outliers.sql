WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), levels AS (
    SELECT *, ln(preco) AS x, median(ln(preco)) OVER (PARTITION BY uf, cidade) AS m
    FROM latest
    WHERE preco > 0 AND uf IS NOT NULL AND cidade IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY uf, cidade) >= 10
), spreads AS (
    SELECT *, median(abs(x - m)) OVER (PARTITION BY uf, cidade) AS d FROM levels
)
SELECT numero_imovel, uf, cidade, preco, exp(m) AS typical_preco, 0.6745 * (x - m) / d AS robust_score
FROM spreads
WHERE d > 0 AND abs(robust_score) > 3.5
