-- uses: current_facilities, ring_edges
WITH containing AS (
    SELECT co_unidade, e.regiao_nome
    FROM current_facilities f
    JOIN ring_edges e USING (municipio)
    WHERE (a.y > latitude) <> (b.y > latitude)
        AND longitude < a.x + (latitude - a.y) / (b.y - a.y) * (b.x - a.x)
    GROUP BY co_unidade, e.regiao_nome, doc_id, object_name, feature_index
    HAVING count(*) % 2 = 1
), mapped AS (
    SELECT co_unidade, min(regiao_nome) AS map_region FROM containing GROUP BY co_unidade
)
SELECT
    co_unidade, regiao_nome AS address_region, map_region,
    CASE
        WHEN latitude IS NULL THEN 'no_point'
        WHEN municipio NOT IN (SELECT municipio FROM boundary_features WHERE regiao_nome NOTNULL)
            THEN 'no_map'
        WHEN map_region IS NULL THEN 'outside'
        WHEN regiao_nome IS NULL THEN 'map_only'
        WHEN regiao_nome = map_region THEN 'agree'
        ELSE 'conflict'
    END AS status
FROM current_facilities
LEFT JOIN mapped USING (co_unidade)
