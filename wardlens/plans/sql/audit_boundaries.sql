-- uses: decoded_rings, region_residents
WITH findings AS (
    SELECT
        doc_id,
        (SELECT count(*) FROM boundary_features f WHERE f.doc_id = m.doc_id) AS polygons,
        (SELECT count(*) FROM decoded_rings r WHERE r.doc_id = m.doc_id AND points IS NULL)
            AS broken_rings,
        (SELECT count(*) FROM decoded_rings r WHERE r.doc_id = m.doc_id AND NOT is_closed)
            AS open_rings,
        (
            SELECT count(*)
            FROM boundary_features f ANTI JOIN region_residents USING (municipio, regiao_nome)
            WHERE f.doc_id = m.doc_id
        ) AS unknown_polygons,
        (
            SELECT count(*)
            FROM region_residents r ANTI JOIN boundary_features USING (municipio, regiao_nome)
            WHERE r.municipio = m.municipio
        ) AS missing_regions
    FROM readable_maps m
)
SELECT doc_id, co_municipio AS municipio, polygons IS NOT NULL AS readable, f.* EXCLUDE (doc_id)
FROM malhas_regioes
LEFT JOIN findings f USING (doc_id)
