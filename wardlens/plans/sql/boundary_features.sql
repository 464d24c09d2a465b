-- uses: readable_maps
WITH objects AS (
    SELECT doc_id, municipio, unnest(map_entries(objects::MAP(VARCHAR, JSON))) AS object
    FROM readable_maps
), listed AS (
    SELECT *, json_extract(object.value, '$.geometries[*]') AS geometries FROM objects
), geometries AS (
    SELECT
        doc_id, object.key AS object_name,
        generate_subscripts(geometries, 1)::INTEGER - 1 AS feature_index,
        municipio, unnest(geometries) AS shape
    FROM listed
)
SELECT
    * EXCLUDE (shape),
    shape ->> '$.properties."Nome da Região"' AS regiao_nome,
    shape ->> '$.properties."Descrição da Região"' AS regiao_descricao,
    coalesce(json_array_length(shape, '$.arcs'), 0)::INTEGER AS ring_count,
    coalesce(try_cast(shape -> '$.arcs' AS INTEGER[][]), []) AS rings
FROM geometries
WHERE (shape ->> '$.type') = 'Polygon'
