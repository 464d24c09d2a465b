SELECT uuid_of(['dim_servicos', lower(codigo), lower(descricao)]) AS id, *, true AS ativo
FROM (
    SELECT min(co_servico) AS codigo, min(ds_servico_especializado) AS descricao
    FROM estabelecimentos_servicos
    GROUP BY lower(co_servico), lower(ds_servico_especializado)
)
WHERE codigo IS NOT NULL AND descricao IS NOT NULL
