SELECT
    uuid_of(['dim_tempos', competencia]) AS id,
    left(competencia, 4)::INTEGER AS ano,
    right(competencia, 2)::INTEGER AS mes
FROM (SELECT competencia FROM rl_estab_complementar UNION SELECT '2024/03')
WHERE regexp_full_match(competencia, '[0-9]{4}/(0[1-9]|1[0-2])')
