-- uses: region_residents, region_adjacency, public_providers
WITH RECURSIVE borders AS (
    SELECT municipio, region_a AS here, region_b AS regiao_nome FROM region_adjacency
    UNION
    SELECT municipio, region_b, region_a FROM region_adjacency
), walks AS (
    SELECT
        municipio, regiao_nome AS origin, regiao_nome AS here, 0 AS hops,
        count(*) OVER (PARTITION BY municipio) AS regions
    FROM region_residents
    UNION
    SELECT municipio, origin, regiao_nome, hops + 1, regions
    FROM walks
    JOIN borders USING (municipio, here)
    JOIN region_residents USING (municipio, regiao_nome)
    WHERE hops < regions
), served AS (
    SELECT DISTINCT municipio, regiao_nome AS here, co_servico
    FROM public_providers
    WHERE regiao_nome IS NOT NULL
)
SELECT r.municipio, r.regiao_nome, s.co_servico, w.hops, w.here AS nearest_region
FROM region_residents r
JOIN served s ON s.municipio = r.municipio
LEFT JOIN walks w ON w.municipio = r.municipio AND w.origin = r.regiao_nome AND w.here = s.here
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.municipio, r.regiao_nome, s.co_servico ORDER BY w.hops, w.here
)
