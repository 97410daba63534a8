WITH observations AS (
    SELECT *, 'history' AS origin FROM price_history
    UNION ALL
    SELECT DISTINCT numero_imovel, observed_at, observed_date, preco, valor_avaliacao, desconto, modalidade, 'snapshot'
    FROM listing_snapshots ANTI JOIN price_history USING (numero_imovel, observed_at)
)
SELECT * FROM observations
WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
QUALIFY row_number() OVER timeline = 1
    OR preco IS DISTINCT FROM lag(preco) OVER timeline
    OR valor_avaliacao IS DISTINCT FROM lag(valor_avaliacao) OVER timeline
    OR desconto IS DISTINCT FROM lag(desconto) OVER timeline
    OR modalidade IS DISTINCT FROM lag(modalidade) OVER timeline
