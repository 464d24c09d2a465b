-- The map documents that are complete, with their objects, arcs and transform.
WITH parts AS (
    SELECT
        doc_id, co_municipio AS municipio,
        document -> '$.objects' AS objects,
        try_cast(document -> '$.arcs' AS BIGINT[][][]) AS arcs,
        try_cast(document -> '$.transform.scale' AS DOUBLE[]) AS scale,
        try_cast(document -> '$.transform.translate' AS DOUBLE[]) AS shift
    FROM (SELECT *, if(json_valid(topojson), topojson, NULL)::JSON AS document FROM malhas_regioes)
)
SELECT * FROM parts
WHERE json_type(objects) = 'OBJECT' AND len(scale) = 2 AND len(shift) = 2
    AND len([pair FOR pair IN flatten(arcs) IF len(pair) <> 2]) = 0
