-- uses: located_neighbourhoods, located_facilities
WITH shares AS (
    SELECT
        n.bairro_cod_correios,
        f.leitos_sus / sum(n.populacao) OVER (PARTITION BY f.co_unidade) AS beds_per_resident
    FROM located_neighbourhoods n
    JOIN located_facilities f ON list_distance(n.unit, f.unit) <= 2 * sin(10 / 6371 / 2)
    WHERE n.populacao > 0 AND f.leitos_sus > 0
)
SELECT
    bairro_cod_correios, municipio, count(beds_per_resident) AS hospitals,
    1e4 * coalesce(sum(beds_per_resident), 0) AS access_per_10k
FROM located_neighbourhoods
LEFT JOIN shares USING (bairro_cod_correios)
WHERE populacao > 0
GROUP BY ALL
