WITH sightings AS (SELECT DISTINCT * FROM listing_snapshots), fields AS (
    SELECT numero_imovel, observed_at,
        unnest(['uf', 'cidade', 'bairro', 'endereco', 'descricao', 'link']) AS field_name,
        unnest([uf, cidade, bairro, endereco, descricao, link]) AS new_value
    FROM sightings
)
SELECT numero_imovel, observed_at, field_name, lag(observed_at) OVER timeline AS previous_at,
    lag(new_value) OVER timeline AS old_value, new_value
FROM fields
WINDOW timeline AS (PARTITION BY numero_imovel, field_name ORDER BY observed_at)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
