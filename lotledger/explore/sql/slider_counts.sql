WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), limits AS (
    SELECT DISTINCT ceil(preco / 10000)::BIGINT * 10000 AS price_limit FROM latest WHERE preco > 0
), settings AS (
    SELECT price_limit, unnest(range(0, 91, 5))::INT AS min_discount FROM limits
)
SELECT price_limit, min_discount, (
    SELECT count(*) FROM latest
    WHERE (preco IS NULL OR preco BETWEEN 0 AND price_limit)
        AND (min_discount = 0 OR coalesce(desconto, 0) >= min_discount)
) AS listings
FROM settings
