-- uses: official_names
WITH details (table_name, co_unidade) AS (
    SELECT 'rl_estab_complementar', co_unidade FROM rl_estab_complementar
    UNION ALL SELECT 'estabelecimentos_servicos', co_unidade FROM estabelecimentos_servicos
    UNION ALL SELECT 'estabelecimentos_habilitacoes', co_unidade FROM estabelecimentos_habilitacoes
), orphans (table_name, municipio, missing_value) AS (
    SELECT table_name, left(co_unidade, 6), co_unidade
    FROM details ANTI JOIN estabelecimentos USING (co_unidade)
    UNION ALL
    SELECT 'estabelecimentos', left(co_unidade, 6), left(co_unidade, 6)
    FROM estabelecimentos ANTI JOIN official_names ON municipio = left(co_unidade, 6)
    UNION ALL
    SELECT 'regras_bairro', co_municipio, bairro_destino
    FROM regras_bairro
    ANTI JOIN official_names ON municipio = co_municipio AND bairro_nome = bairro_destino
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
