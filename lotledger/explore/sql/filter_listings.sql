WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT * FROM latest
WHERE desconto >= 30 AND (preco IS NULL OR preco BETWEEN 0 AND 200000 OR NOT EXISTS (FROM latest WHERE preco > 0))
