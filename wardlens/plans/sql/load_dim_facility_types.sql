-- uses: clean_registry
SELECT uuid_of(['dim_tipos_estabelecimentos', lower(nome)]) AS id, nome
FROM (
    SELECT min(tipo_estabelecimento) AS nome
    FROM clean_registry
    GROUP BY lower(tipo_estabelecimento)
)
WHERE length(nome) > 0
