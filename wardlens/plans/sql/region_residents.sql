-- Each region's residents; null unless there are any.
SELECT
    municipio_cod_correios AS municipio, regiao_nome,
    if(sum(bairro_populacao) > 0, sum(bairro_populacao), NULL) AS residents
FROM localidades
GROUP BY ALL
