-- Every ring as a list of points; null if it is broken.
-- uses: boundary_features, decoded_arcs
WITH listed AS (
    SELECT
        doc_id, object_name, feature_index, municipio, regiao_nome,
        generate_subscripts(rings, 1)::INTEGER - 1 AS ring_index, unnest(rings) AS ring
    FROM boundary_features
), arc_lists AS (
    SELECT doc_id, list(points ORDER BY arc) AS arcs FROM decoded_arcs GROUP BY doc_id
), pieces AS (
    SELECT * EXCLUDE (ring, arcs), [if(i < 0, arcs[-i][:-:-1], arcs[i + 1]) FOR i IN ring] AS parts
    FROM listed
    LEFT JOIN arc_lists USING (doc_id)
)
SELECT
    * EXCLUDE (parts),
    CASE WHEN list_count(parts) = len(parts)
        THEN flatten([if(n = 1, part, part[2:]) FOR part, n IN parts])
    END AS points,
    len(points) >= 4 AND points[1] = points[-1] AS is_closed
FROM pieces
