WITH legacy AS (
    SELECT *, try_strptime(regexp_extract(observed_at, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'), '%Y-%m-%dT%H:%M:%S') AS clock
    FROM legacy_snapshots
    QUALIFY clock IS NOT NULL AND row_number() OVER (PARTITION BY numero_imovel, clock ORDER BY observed_at) = 1
), sightings AS (
    SELECT numero_imovel, observed_at, observed_date, preco, valor_avaliacao, desconto, modalidade
    FROM listing_snapshots
    UNION
    SELECT numero_imovel, clock, clock::DATE, preco, valor_avaliacao, desconto,
        nullif(nullif(modalidade, 'nan'), 'None')
    FROM legacy
), observations AS (
    SELECT *, 'history' AS origin FROM price_history
    UNION ALL
    SELECT *, 'snapshot' FROM sightings ANTI JOIN price_history USING (numero_imovel, observed_at)
)
SELECT * FROM observations
WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
QUALIFY row_number() OVER timeline = 1
    OR preco IS DISTINCT FROM lag(preco) OVER timeline
    OR valor_avaliacao IS DISTINCT FROM lag(valor_avaliacao) OVER timeline
    OR desconto IS DISTINCT FROM lag(desconto) OVER timeline
    OR modalidade IS DISTINCT FROM lag(modalidade) OVER timeline
