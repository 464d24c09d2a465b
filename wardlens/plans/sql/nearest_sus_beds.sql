-- uses: located_neighbourhoods, located_facilities
SELECT
    n.bairro_cod_correios, n.municipio, f.co_unidade,
    2 * 6371 * asin(list_distance(n.unit, f.unit) / 2) AS distance_km,
    f.leitos_sus, f.municipio = n.municipio AS same_municipality
FROM located_neighbourhoods n
LEFT JOIN located_facilities f ON f.leitos_sus > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY n.bairro_cod_correios ORDER BY round(distance_km, 9), f.co_unidade
)
