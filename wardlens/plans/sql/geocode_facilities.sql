-- uses: clean_registry, official_names, located_neighbourhoods
WITH newest AS (
    SELECT
        *, left(co_unidade, 6) AS municipio, regexp_replace(co_cep, '[^0-9]', '', 'g') AS digits,
        if(length(digits) = 8, digits, NULL) AS postcode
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
), readings AS (
    SELECT
        co_unidade, municipio, postcode, unnest(range(5)) AS turn,
        unnest(['given', 'longitude_sign', 'latitude_sign', 'both_signs', 'swapped']) AS way,
        unnest([nu_latitude, nu_latitude, -nu_latitude, -nu_latitude, nu_longitude]) AS north,
        unnest([nu_longitude, -nu_longitude, nu_longitude, -nu_longitude, nu_latitude]) AS east
    FROM newest
), plausible AS (
    SELECT readings.*
    FROM readings
    LEFT JOIN located_neighbourhoods USING (municipio)
    WHERE abs(north) <= 90 AND abs(east) <= 180 AND NOT (north = 0 AND east = 0)
    GROUP BY ALL
    HAVING coalesce(min(list_distance(unit, [
        cos(radians(north)) * cos(radians(east)),
        cos(radians(north)) * sin(radians(east)),
        sin(radians(north))
    ])), 0) <= 2 * sin(50 / 6371 / 2)
), offers AS (
    SELECT co_unidade, turn, way, north::DOUBLE AS latitude, east::DOUBLE AS longitude
    FROM plausible
    UNION ALL
    SELECT n.co_unidade, 5, 'postcode', median(north::DOUBLE), median(east::DOUBLE)
    FROM newest n JOIN plausible p USING (municipio, postcode)
    WHERE way = 'given'
    GROUP BY n.co_unidade
    UNION ALL
    SELECT co_unidade, 6, 'neighbourhood', bairro_latitude, bairro_longitude
    FROM newest n
    JOIN official_names o ON o.municipio = n.municipio AND o.bairro_nome = n.no_bairro
    JOIN located_neighbourhoods USING (bairro_cod_correios)
    JOIN localidades USING (bairro_cod_correios)
    UNION ALL
    SELECT co_unidade, 7, 'none', NULL, NULL FROM newest
)
SELECT co_unidade, left(co_unidade, 6) AS municipio, way AS point_source, latitude, longitude
FROM offers
QUALIFY turn = min(turn) OVER (PARTITION BY co_unidade)
