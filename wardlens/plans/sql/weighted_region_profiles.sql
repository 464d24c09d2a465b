-- uses: month_capacity
WITH members AS (
    SELECT bairro_cod_correios, tipo_prestador FROM month_capacity
    UNION
    SELECT bairro_cod_correios, NULL FROM localidades
), totals AS (
    SELECT
        municipio_cod_correios AS municipio, regiao_nome, tipo_prestador,
        count(*) AS neighbourhoods,
        sum(bairro_area_ha)::DECIMAL(28, 2) AS area_ha,
        sum(bairro_populacao)::BIGINT AS populacao,
        sum(bairro_populacao * bairro_renda_media)::DOUBLE AS poder_aquisitivo,
        sum(bairro_populacao) FILTER (bairro_renda_media IS NOT NULL) AS earners
    FROM members
    JOIN localidades USING (bairro_cod_correios)
    GROUP BY ALL
)
SELECT * EXCLUDE (earners), if(earners > 0, poder_aquisitivo / earners, NULL) AS renda_media
FROM totals
