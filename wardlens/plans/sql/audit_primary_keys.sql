WITH keys (table_name, parts) AS (
    SELECT 'estabelecimentos', [co_unidade] FROM estabelecimentos
    UNION ALL
    SELECT 'rl_estab_complementar', [co_unidade, competencia, co_leito] FROM rl_estab_complementar
    UNION ALL
    SELECT 'estabelecimentos_servicos', [co_unidade, co_servico] FROM estabelecimentos_servicos
    UNION ALL
    SELECT 'estabelecimentos_habilitacoes', [co_unidade, co_habilitacao]
    FROM estabelecimentos_habilitacoes
    UNION ALL
    SELECT 'localidades', [municipio_cod_correios, bairro_nome] FROM localidades
)
SELECT
    table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3,
    count(*) AS row_count, list_count(parts) < len(parts) AS has_null
FROM keys
GROUP BY table_name, parts
HAVING row_count > 1 OR has_null
