-- uses: decoded_rings
SELECT
    doc_id, object_name, feature_index, ring_index,
    generate_subscripts(points, 1)::INTEGER - 1 AS vertex_index,
    unnest(points).x AS x, unnest(points).y AS y
FROM decoded_rings
