-- uses: ring_edges
WITH measured AS (
    SELECT
        doc_id, object_name, feature_index, ring_index, origin AS p,
        abs(sum((a.x - p.x) * (b.y - p.y) - (b.x - p.x) * (a.y - p.y))) / 2 AS area,
        sum(sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2)) AS perimeter,
        min(a.x) AS min_x, min(a.y) AS min_y, max(a.x) AS max_x, max(a.y) AS max_y
    FROM (SELECT *, origin AS p FROM ring_edges)
    GROUP BY 1, 2, 3, 4, 5
), enclosures AS (
    SELECT doc_id, object_name, feature_index, m.ring_index
    FROM measured m
    JOIN ring_edges e USING (doc_id, object_name, feature_index)
    GROUP BY doc_id, object_name, feature_index, m.ring_index, e.ring_index
    HAVING count(*) FILTER (
        (a.y > p.y) <> (b.y > p.y) AND p.x < a.x + (p.y - a.y) / (b.y - a.y) * (b.x - a.x)
    ) % 2 = 1
    AND NOT bool_or(
        (a.x - p.x) * (b.y - p.y) = (b.x - p.x) * (a.y - p.y)
        AND (a.x - p.x) * (b.x - p.x) + (a.y - p.y) * (b.y - p.y) <= 0
    )
), depths AS (
    SELECT *, count(*) % 2 = 1 AS is_hole FROM enclosures GROUP BY ALL
)
SELECT
    doc_id, object_name, feature_index,
    count(*)::INTEGER AS closed_rings,
    (count(*) FILTER (is_hole))::INTEGER AS holes,
    first(ring_index ORDER BY m.area::FLOAT DESC, ring_index) AS outline_ring,
    sum(if(is_hole, -m.area, m.area)) AS area,
    sum(perimeter) AS perimeter,
    min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM measured m
LEFT JOIN depths USING (doc_id, object_name, feature_index, ring_index)
GROUP BY 1, 2, 3
