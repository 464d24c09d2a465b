-- Every edge of a closed ring, from `a` to `b`, with the ring's first vertex.
-- uses: decoded_rings
SELECT
    * EXCLUDE (points, is_closed),
    points[1] AS origin, unnest(points[:-2]) AS a, unnest(points[2:]) AS b
FROM decoded_rings
WHERE is_closed
