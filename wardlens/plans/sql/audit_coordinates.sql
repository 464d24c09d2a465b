-- uses: clean_registry, current_facilities, located_neighbourhoods
WITH delivered AS (
    SELECT co_unidade, nu_latitude AS y, nu_longitude AS x
    FROM clean_registry
    QUALIFY 1 = row_number() OVER (
        PARTITION BY co_unidade
        ORDER BY
            dt_atualizacao DESC, co_cnes DESC, no_razao_social DESC, no_fantasia DESC,
            no_logradouro DESC, nu_endereco DESC, no_complemento DESC, co_cep DESC,
            nu_latitude DESC, nu_longitude DESC
    )
), readings (co_unidade, preference, finding, north, east) AS (
    SELECT co_unidade, 1, 'plausible', y, x FROM delivered
    UNION ALL SELECT co_unidade, 2, 'swapped', x, y FROM delivered
    UNION ALL SELECT co_unidade, 3, 'wrong_sign', -y, -x FROM delivered
    UNION ALL SELECT co_unidade, 4, 'wrong_sign', -y, x FROM delivered
    UNION ALL SELECT co_unidade, 5, 'wrong_sign', y, -x FROM delivered
), best AS (
    SELECT readings.*
    FROM readings
    JOIN current_facilities f USING (co_unidade)
    JOIN located_neighbourhoods n USING (municipio)
    LEFT JOIN located_neighbourhoods own ON own.bairro_cod_correios = f.bairro_cod_correios
    WHERE abs(north) <= 90 AND abs(east) <= 180 AND NOT (north = 0 AND east = 0)
        AND 2 * sin(25 / 6371 / 2) >= list_distance(coalesce(own.unit, n.unit), [
            cos(radians(coalesce(north, 0))) * cos(radians(coalesce(east, 0))),
            cos(radians(coalesce(north, 0))) * sin(radians(coalesce(east, 0))),
            sin(radians(coalesce(north, 0)))
        ])
    QUALIFY 1 = row_number() OVER (PARTITION BY co_unidade ORDER BY preference)
)
SELECT
    co_unidade, bairro_cod_correios,
    CASE
        WHEN finding IS NOT NULL THEN finding
        WHEN y IS NULL OR x IS NULL OR (y = 0 AND x = 0) THEN 'missing'
        WHEN abs(y) > 90 OR abs(x) > 180 THEN 'out_of_range'
        WHEN municipio NOT IN (SELECT municipio FROM located_neighbourhoods) THEN 'unchecked'
        ELSE 'misplaced'
    END AS finding,
    north AS latitude, east AS longitude
FROM current_facilities
JOIN delivered USING (co_unidade)
LEFT JOIN best USING (co_unidade)
WHERE best.finding IS DISTINCT FROM 'plausible'
