SELECT numero_imovel, lag(observed_at) OVER timeline AS changed_at, observed_at AS reverted_at,
    preco AS usual_preco, lag(preco) OVER timeline AS interim_preco,
    if(interim_preco < preco, 'down', 'up') AS direction
FROM price_history
WINDOW timeline AS (PARTITION BY numero_imovel ORDER BY observed_at)
QUALIFY lag(preco, 2) OVER timeline = preco AND interim_preco <> preco
    AND observed_date - lag(observed_date) OVER timeline <= 7
