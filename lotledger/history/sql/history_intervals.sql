SELECT numero_imovel, (row_number() OVER timeline)::INT AS version_no,
    observed_at AS valid_from, lead(observed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current,
    (CASE WHEN valid_to IS NOT NULL THEN lead(observed_date) OVER timeline - observed_date
        WHEN last_seen < observed_date THEN 0
        ELSE last_seen - observed_date END)::INT AS days_valid,
    preco, valor_avaliacao, desconto, modalidade
FROM price_history
LEFT JOIN asset_meta USING (numero_imovel)
WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
