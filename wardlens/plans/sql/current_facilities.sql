-- uses: clean_registry, official_names
WITH newest AS (
    SELECT
        *,
        abs(nu_latitude) <= 90 AND abs(nu_longitude) <= 180
            AND NOT (nu_latitude = 0 AND nu_longitude = 0) AS has_point
    FROM clean_registry
    WHERE co_unidade IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY co_unidade
        ORDER BY
            dt_atualizacao DESC, co_cnes DESC, no_razao_social DESC, no_fantasia DESC,
            no_logradouro DESC, nu_endereco DESC, no_complemento DESC, co_cep DESC,
            nu_latitude DESC, nu_longitude DESC, no_bairro DESC, tipo_estabelecimento DESC,
            tipo_prestador DESC, atende_sus DESC
    )
), beds AS (
    SELECT
        co_unidade,
        sum(qt_exist) FILTER (qt_exist > 0) AS leitos,
        sum(qt_sus) FILTER (qt_sus > 0) AS leitos_sus
    FROM rl_estab_complementar
    WHERE competencia = '2024/03'
    GROUP BY co_unidade
)
SELECT
    co_unidade, left(co_unidade, 6) AS municipio, bairro_cod_correios, regiao_nome, no_fantasia,
    lower(nullif(tipo_estabelecimento, '')) AS tipo_estabelecimento,
    lower(nullif(tipo_prestador, '')) AS tipo_prestador,
    coalesce(atende_sus = 'Sim', false) AS atende_sus,
    if(has_point, nu_latitude, NULL) AS latitude,
    if(has_point, nu_longitude, NULL) AS longitude,
    coalesce(leitos, 0)::BIGINT AS leitos,
    coalesce(leitos_sus, 0)::BIGINT AS leitos_sus
FROM newest
LEFT JOIN beds USING (co_unidade)
LEFT JOIN official_names o ON o.municipio = left(co_unidade, 6) AND o.bairro_nome = no_bairro
