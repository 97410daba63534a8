WITH known AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) = 1
), sequence AS (
    SELECT numero_imovel, observed_at, observed_date, preco, valor_avaliacao, desconto, modalidade, true AS stored
    FROM known
    UNION ALL
    SELECT DISTINCT s.numero_imovel, s.observed_at, s.observed_date,
        s.preco, s.valor_avaliacao, s.desconto, s.modalidade, false
    FROM listing_snapshots s
    LEFT JOIN known k USING (numero_imovel)
    LEFT JOIN asset_meta a USING (numero_imovel)
    WHERE coalesce(s.observed_date >= a.last_seen, true) AND coalesce(s.observed_at > k.observed_at, true)
), appended AS (
    SELECT * EXCLUDE (stored), if(row_number() OVER timeline = 1, 'new', 'changed') AS change_kind
    FROM sequence
    WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
    QUALIFY NOT stored AND (
        row_number() OVER timeline = 1
        OR preco IS DISTINCT FROM lag(preco) OVER timeline
        OR valor_avaliacao IS DISTINCT FROM lag(valor_avaliacao) OVER timeline
        OR desconto IS DISTINCT FROM lag(desconto) OVER timeline
        OR modalidade IS DISTINCT FROM lag(modalidade) OVER timeline)
)
SELECT * FROM appended
