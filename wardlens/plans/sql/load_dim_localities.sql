SELECT
    uuid_of(['dim_localidades', bairro_cod_correios::VARCHAR]) AS id,
    municipio_cod_correios, municipio_nome, regiao_nome, regiao_descricao, bairro_cod_correios,
    bairro_nome, bairro_area_ha, bairro_populacao, bairro_renda_media
FROM localidades
WHERE length(rtrim(municipio_nome, ' ')) <= 256
    AND length(rtrim(regiao_nome, ' ')) <= 256
    AND length(rtrim(bairro_nome, ' ')) <= 256
    AND length(rtrim(regiao_descricao, ' ')) <= 4000
