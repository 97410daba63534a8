WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
), known AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) = 1
), appended AS (
    SELECT l.*
    FROM latest l
    LEFT JOIN known k USING (numero_imovel)
    LEFT JOIN asset_meta a USING (numero_imovel)
    WHERE (a.last_seen IS NULL OR l.observed_date >= a.last_seen)
        AND (k.observed_at IS NULL OR l.observed_at > k.observed_at AND (
            l.preco IS DISTINCT FROM k.preco
            OR l.valor_avaliacao IS DISTINCT FROM k.valor_avaliacao
            OR l.desconto IS DISTINCT FROM k.desconto
            OR l.modalidade IS DISTINCT FROM k.modalidade))
)
SELECT *, false AS appended FROM price_history
UNION ALL
SELECT numero_imovel, observed_at, observed_date, preco, valor_avaliacao, desconto, modalidade, true FROM appended
