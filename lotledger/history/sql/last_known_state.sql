SELECT numero_imovel, observed_at, preco, valor_avaliacao, desconto, modalidade
FROM price_history
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY numero_imovel)
