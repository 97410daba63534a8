WITH timed AS (
    SELECT *, try_strptime(regexp_extract(observed_at, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'), '%Y-%m-%dT%H:%M:%S') AS clock
    FROM legacy_snapshots
)
SELECT numero_imovel,
    regexp_replace(uf, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS uf,
    nullif(nullif(cidade, 'nan'), 'None') AS cidade, nullif(nullif(bairro, 'nan'), 'None') AS bairro,
    nullif(nullif(endereco, 'nan'), 'None') AS endereco, preco, valor_avaliacao, desconto,
    nullif(nullif(modalidade, 'nan'), 'None') AS modalidade, nullif(nullif(descricao, 'nan'), 'None') AS descricao,
    nullif(nullif(link, 'nan'), 'None') AS link, clock AS observed_at, clock::DATE AS observed_date
FROM timed
WHERE clock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY numero_imovel, clock ORDER BY timed.observed_at) = 1
