-- Every arc as a list of points.
-- uses: readable_maps
WITH listed AS (
    SELECT doc_id, scale, shift, generate_subscripts(arcs, 1) - 1 AS arc, unnest(arcs) AS deltas
    FROM readable_maps
)
SELECT
    doc_id,
    arc,
    [
        {
            'x': list_sum([d[1] FOR d IN deltas[:n]]) * scale[1] + shift[1],
            'y': list_sum([d[2] FOR d IN deltas[:n]]) * scale[2] + shift[2]
        }
        FOR n IN generate_series(1, len(deltas))
    ] AS points
FROM listed
