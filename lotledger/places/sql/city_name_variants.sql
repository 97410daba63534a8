WITH spellings AS (
    SELECT uf, cidade, trim(regexp_replace(strip_accents(lower(cidade)), '[^a-z0-9]+', ' ', 'g')) AS folded_name,
        count(*) AS assets
    FROM asset_meta
    WHERE uf IS NOT NULL AND folded_name <> ''
    GROUP BY ALL
)
SELECT uf, cidade, folded_name,
    first_value(cidade) OVER (PARTITION BY uf, folded_name ORDER BY assets DESC, cidade) AS usual_name,
    assets, (sum(assets) OVER (PARTITION BY uf, folded_name))::BIGINT AS city_assets
FROM spellings
