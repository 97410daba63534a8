WITH numbered AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY observed_at DESC) AS age FROM listing_snapshots
)
SELECT numero_imovel,
    CASE WHEN a.age IS NULL THEN 'added' WHEN b.age IS NULL THEN 'removed' ELSE 'edited' END AS difference,
    CASE WHEN difference = 'edited' THEN concat_ws(',',
        if(a.uf IS DISTINCT FROM b.uf, 'uf', NULL),
        if(a.cidade IS DISTINCT FROM b.cidade, 'cidade', NULL),
        if(a.bairro IS DISTINCT FROM b.bairro, 'bairro', NULL),
        if(a.endereco IS DISTINCT FROM b.endereco, 'endereco', NULL),
        if(a.preco IS DISTINCT FROM b.preco, 'preco', NULL),
        if(a.valor_avaliacao IS DISTINCT FROM b.valor_avaliacao, 'valor_avaliacao', NULL),
        if(a.desconto IS DISTINCT FROM b.desconto, 'desconto', NULL),
        if(a.modalidade IS DISTINCT FROM b.modalidade, 'modalidade', NULL),
        if(a.descricao IS DISTINCT FROM b.descricao, 'descricao', NULL),
        if(a.link IS DISTINCT FROM b.link, 'link', NULL)) END AS edited_fields,
    if(b.age IS NULL, a.uf, b.uf) AS uf, a.preco AS preco_before, b.preco AS preco_after
FROM (FROM numbered WHERE age = 2) a
FULL JOIN (FROM numbered WHERE age = 1) b USING (numero_imovel)
WHERE edited_fields IS DISTINCT FROM ''
