-- uses: boundary_features, decoded_arcs
WITH users AS (
    SELECT DISTINCT doc_id, municipio, regiao_nome, if(i < 0, -i - 1, i) AS arc
    FROM (SELECT *, unnest(flatten(rings)) AS i FROM boundary_features)
)
SELECT
    doc_id, a.regiao_nome AS region_a, b.regiao_nome AS region_b, municipio,
    count(*) AS shared_arcs,
    coalesce(sum(list_sum([
        sqrt((p.x - points[n].x) ** 2 + (p.y - points[n].y) ** 2) FOR p, n IN points[2:]
    ])), 0) AS border_length
FROM users a
JOIN users b USING (doc_id, municipio, arc)
JOIN decoded_arcs USING (doc_id, arc)
WHERE a.regiao_nome < b.regiao_nome
GROUP BY 1, 2, 3, 4
