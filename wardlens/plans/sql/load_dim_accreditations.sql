WITH recoded AS (
    SELECT
        co_habilitacao AS code,
        if(no_habilitacao < 'NÃO ACHOU', 'DESCONHECIDO', no_habilitacao) AS label
    FROM estabelecimentos_habilitacoes
), members AS (
    SELECT min(code) AS codigo, min(label) AS descricao
    FROM recoded
    WHERE code IS NOT NULL AND label IS NOT NULL
    GROUP BY lower(code), lower(label)
)
SELECT
    uuid_of(['dim_habilitacoes', lower(codigo), lower(descricao)]) AS id,
    *, NULL::VARCHAR AS apelido, true AS ativo
FROM members
