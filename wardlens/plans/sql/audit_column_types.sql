WITH cells AS (
    SELECT 'estabelecimentos' AS table_name, column_name, value
    FROM estabelecimentos UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (co_unidade, co_cnes, co_cep, atende_sus)
    )
    UNION ALL
    SELECT 'localidades', column_name, value
    FROM localidades UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (municipio_nome, regiao_nome, bairro_nome, regiao_descricao)
    )
    UNION ALL
    SELECT 'rl_estab_complementar', 'competencia', competencia FROM rl_estab_complementar
    UNION ALL
    SELECT 'estabelecimentos_servicos', column_name, value
    FROM estabelecimentos_servicos UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (ambulatorial_sus, ambulatorial, hospitalar_sus, hospitalar)
    )
), judged AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'co_unidade' THEN length(rtrim(value, ' ')) > 13
            WHEN column_name = 'co_cnes' THEN length(rtrim(value, ' ')) > 7
            WHEN column_name = 'co_cep' THEN length(rtrim(value, ' ')) > 8
            WHEN column_name = 'regiao_descricao' THEN length(rtrim(value, ' ')) > 4000
            WHEN table_name = 'localidades' THEN length(rtrim(value, ' ')) > 256
            WHEN column_name = 'competencia'
                THEN NOT regexp_full_match(value, '[0-9]{4}/(0[1-9]|1[0-2])')
            ELSE value NOT IN ('Sim', 'Não')
        END AS is_bad
    FROM cells
)
SELECT
    table_name, column_name, count(value) AS checked_rows,
    count(*) FILTER (is_bad) AS bad_rows, min(value) FILTER (is_bad) AS least_bad_value
FROM judged
GROUP BY ALL
