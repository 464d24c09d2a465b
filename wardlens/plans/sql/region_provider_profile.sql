-- uses: month_capacity
SELECT
    municipio, regiao_nome, regiao_descricao, tipo_prestador,
    sum(bairro_area_ha)::DECIMAL(28, 2) AS area_ha,
    sum(bairro_populacao)::BIGINT AS populacao,
    sum(bairro_renda_media)::DOUBLE / count(bairro_renda_media) AS renda_media,
    populacao * renda_media AS poder_aquisitivo,
    count(*) AS capacity_rows
FROM month_capacity
GROUP BY 1, 2, 3, 4
