-- The neighbourhoods with a valid point, which `unit` gives as a vector of length 1.
SELECT
    bairro_cod_correios, municipio_cod_correios AS municipio, regiao_nome,
    bairro_populacao AS populacao,
    [
        cos(radians(bairro_latitude)) * cos(radians(bairro_longitude)),
        cos(radians(bairro_latitude)) * sin(radians(bairro_longitude)),
        sin(radians(bairro_latitude))
    ] AS unit
FROM localidades
WHERE abs(bairro_latitude) <= 90 AND abs(bairro_longitude) <= 180
    AND NOT (bairro_latitude = 0 AND bairro_longitude = 0)
