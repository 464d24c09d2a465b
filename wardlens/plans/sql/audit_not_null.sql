WITH cells AS (
    SELECT 'estabelecimentos' AS table_name, column_name, value
    FROM estabelecimentos UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (co_unidade, no_bairro, tipo_estabelecimento, tipo_prestador)
    )
    UNION ALL
    SELECT 'rl_estab_complementar', column_name, value
    FROM rl_estab_complementar UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (co_unidade, competencia)
    )
    UNION ALL
    SELECT 'estabelecimentos_servicos', column_name, value
    FROM estabelecimentos_servicos UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (co_unidade, co_servico, ds_servico_especializado)
    )
    UNION ALL
    SELECT 'estabelecimentos_habilitacoes', column_name, value
    FROM estabelecimentos_habilitacoes UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (co_unidade, co_habilitacao, no_habilitacao)
    )
)
SELECT
    table_name, column_name, count(*) AS total_rows,
    count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (value = '') AS empty_rows
FROM cells
GROUP BY ALL
