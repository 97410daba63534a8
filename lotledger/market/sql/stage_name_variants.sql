SELECT modalidade, count(*) AS history_rows, min(observed_date) AS first_used, max(observed_date) AS last_used,
    CASE trim(regexp_replace(strip_accents(lower(modalidade)), '[^a-z0-9]+', ' ', 'g'))
        WHEN '1 leilao' THEN '1º Leilão'
        WHEN '2 leilao' THEN '2º Leilão'
        WHEN 'licitacao aberta' THEN 'Licitação Aberta'
        WHEN 'venda online' THEN 'Venda Online'
        WHEN 'venda direta' THEN 'Venda Direta'
    END AS usual_stage
FROM price_history
WHERE modalidade IS NOT NULL
GROUP BY modalidade
