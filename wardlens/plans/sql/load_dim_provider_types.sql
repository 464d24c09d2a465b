-- uses: clean_registry
SELECT uuid_of(['dim_tipos_prestadores', lower(nome)]) AS id, nome
FROM (SELECT min(tipo_prestador) AS nome FROM clean_registry GROUP BY lower(tipo_prestador))
WHERE length(nome) > 0
