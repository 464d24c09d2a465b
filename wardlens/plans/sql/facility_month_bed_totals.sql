SELECT
    co_unidade, competencia, count(*) AS bed_rows,
    sum(qt_exist)::BIGINT AS leitos, sum(qt_sus)::BIGINT AS leitos_sus
FROM rl_estab_complementar
WHERE co_unidade IS NOT NULL AND competencia IS NOT NULL
GROUP BY ALL
