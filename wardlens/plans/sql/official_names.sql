-- Each neighbourhood name of a municipality, with the lowest code that bears it.
SELECT
    municipio_cod_correios AS municipio,
    bairro_nome,
    min(bairro_cod_correios) AS bairro_cod_correios,
    arg_min(regiao_nome, bairro_cod_correios) AS regiao_nome
FROM localidades
GROUP BY ALL
