-- The rows of the services fact, each with the key of its capacity row.
-- uses: clean_registry, month_capacity, load_dim_services
SELECT
    c.id AS parent, m.id AS member, c.codigo_unidade, c.bairro_cod_correios, m.codigo, m.descricao,
    s.ds_servico_especializado,
    coalesce(s.ambulatorial_sus = 'Sim', false) AS ambulatorial_sus,
    coalesce(s.ambulatorial = 'Sim', false) AS ambulatorial,
    coalesce(s.hospitalar_sus = 'Sim', false) AS hospitalar_sus,
    coalesce(s.hospitalar = 'Sim', false) AS hospitalar
FROM estabelecimentos_servicos s
JOIN clean_registry USING (co_unidade)
JOIN month_capacity c ON c.codigo_unidade = s.co_unidade
JOIN load_dim_services m ON lower(m.codigo) = lower(s.co_servico)
