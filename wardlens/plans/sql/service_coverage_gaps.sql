-- uses: public_providers
SELECT
    l.bairro_cod_correios, p.co_servico, p.municipio, l.regiao_nome,
    l.bairro_populacao AS populacao,
    count(*) FILTER (p.regiao_nome = l.regiao_nome) AS providers_in_region,
    count(*) AS providers_in_municipality
FROM localidades l
JOIN public_providers p ON p.municipio = l.municipio_cod_correios
WHERE p.bairro_cod_correios IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING NOT bool_or(p.bairro_cod_correios = l.bairro_cod_correios)
