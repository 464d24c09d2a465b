-- uses: located_neighbourhoods, located_facilities
SELECT
    n.bairro_cod_correios, n.municipio, count(co_unidade) AS facilities,
    count(*) FILTER (atende_sus) AS sus_facilities,
    count(DISTINCT tipo_estabelecimento) AS facility_types,
    coalesce(sum(leitos), 0)::BIGINT AS leitos, coalesce(sum(leitos_sus), 0)::BIGINT AS leitos_sus
FROM located_neighbourhoods n
LEFT JOIN located_facilities f ON list_distance(n.unit, f.unit) <= 2 * sin(2 / 6371 / 2)
GROUP BY ALL
