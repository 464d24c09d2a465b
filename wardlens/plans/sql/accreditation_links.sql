-- The rows of the accreditations fact, each with the key of its capacity row.
-- uses: clean_registry, month_capacity, load_dim_accreditations
SELECT
    c.id AS parent, m.id AS member, c.codigo_unidade, c.bairro_cod_correios, m.codigo, m.descricao
FROM estabelecimentos_habilitacoes h
JOIN clean_registry USING (co_unidade)
JOIN month_capacity c ON c.codigo_unidade = h.co_unidade
JOIN load_dim_accreditations m ON lower(m.codigo) = lower(h.co_habilitacao)
