WITH labels (catalogue, codigo, descricao) AS (
    SELECT 'service', lower(co_servico), lower(ds_servico_especializado)
    FROM estabelecimentos_servicos
    UNION ALL
    SELECT 'accreditation', lower(co_habilitacao), lower(no_habilitacao)
    FROM estabelecimentos_habilitacoes
)
SELECT
    catalogue, codigo, descricao, count(*) AS row_count,
    1 = row_number() OVER (code ORDER BY count(*) DESC, descricao) AS is_usual
FROM labels
WHERE codigo IS NOT NULL AND descricao IS NOT NULL
GROUP BY catalogue, codigo, descricao
WINDOW code AS (PARTITION BY catalogue, codigo)
QUALIFY count(*) OVER code > 1
