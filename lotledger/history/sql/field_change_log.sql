WITH fields AS (
    SELECT numero_imovel, observed_at,
        unnest(['preco', 'valor_avaliacao', 'desconto', 'modalidade']) AS field_name,
        unnest([preco, valor_avaliacao, desconto, NULL]) AS new_number,
        unnest([NULL, NULL, NULL, modalidade]) AS new_text
    FROM price_history
), compared AS (
    SELECT *, lag(new_number) OVER timeline AS old_number, lag(new_text) OVER timeline AS old_text
    FROM fields
    WINDOW timeline AS (PARTITION BY numero_imovel, field_name ORDER BY observed_at)
    QUALIFY row_number() OVER timeline > 1
)
SELECT numero_imovel, observed_at, field_name,
    CASE WHEN old_number IS NULL AND old_text IS NULL THEN 'filled'
        WHEN new_number IS NULL AND new_text IS NULL THEN 'cleared'
        ELSE 'changed' END AS change_kind,
    old_number, new_number, old_text, new_text
FROM compared
WHERE old_number IS DISTINCT FROM new_number OR old_text IS DISTINCT FROM new_text
