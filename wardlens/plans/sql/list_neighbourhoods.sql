SELECT left(co_unidade, 6) AS municipio, no_bairro, count(*) AS row_count
FROM estabelecimentos
WHERE co_unidade IS NOT NULL
GROUP BY ALL
