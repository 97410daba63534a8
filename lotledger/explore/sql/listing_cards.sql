WITH latest AS (
    SELECT DISTINCT * FROM listing_snapshots
    WHERE observed_at = (SELECT max(observed_at) FROM listing_snapshots)
)
SELECT numero_imovel, concat(cidade, ' / ', uf) AS place_text, concat(endereco, ' — ', bairro) AS address_text,
    'R$ ' || if(preco < 0, '-', '') || format('{:,}', printf('%.0f', abs(preco))::BIGINT) AS preco_text,
    'R$ ' || if(valor_avaliacao < 0, '-', '') || format('{:,}', printf('%.0f', abs(valor_avaliacao))::BIGINT)
        AS avaliacao_text,
    printf('%.0f%%', desconto) AS desconto_text, strftime(observed_at, '%d/%m/%Y %H:%M') AS updated_text
FROM latest
