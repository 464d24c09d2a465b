-- uses: located_neighbourhoods, located_facilities, offered_services
SELECT
    n.bairro_cod_correios, co_servico, municipio, co_unidade,
    2 * 6371 * asin(list_distance(n.unit, f.unit) / 2) AS distance_km
FROM located_neighbourhoods n
JOIN located_facilities f USING (municipio)
JOIN offered_services USING (co_unidade)
WHERE is_public
QUALIFY 1 = row_number() OVER (
    PARTITION BY n.bairro_cod_correios, co_servico ORDER BY round(distance_km, 9), co_unidade
)
