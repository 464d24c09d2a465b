SELECT co_unidade, competencia, sum(qt_exist)::BIGINT AS leitos, sum(qt_sus)::BIGINT AS leitos_sus
FROM estabelecimentos
JOIN rl_estab_complementar USING (co_unidade)
WHERE competencia = '2024/03'
GROUP BY ALL
