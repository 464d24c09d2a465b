-- uses: boundary_vertices, month_capacity
WITH sizes AS (
    SELECT doc_id, object_name, feature_index, count(*) AS vertices
    FROM boundary_vertices
    GROUP BY ALL
), profiles AS (
    SELECT
        municipio_cod_correios AS municipio, regiao_nome,
        sum(bairro_populacao)::BIGINT AS populacao,
        sum(bairro_renda_media)::DOUBLE / count(bairro_renda_media) AS renda_media
    FROM localidades
    GROUP BY ALL
), loads AS (
    SELECT
        municipio, regiao_nome, count(*) AS loaded,
        sum(leitos)::BIGINT AS leitos, sum(leitos_sus)::BIGINT AS leitos_sus
    FROM month_capacity
    GROUP BY ALL
)
SELECT
    doc_id, object_name, feature_index, municipio, regiao_nome,
    coalesce(vertices, 0) AS vertex_count,
    populacao, renda_media, populacao * renda_media AS poder_aquisitivo,
    coalesce(loaded, 0) AS capacity_rows, leitos, leitos_sus
FROM boundary_features
LEFT JOIN sizes USING (doc_id, object_name, feature_index)
LEFT JOIN profiles USING (municipio, regiao_nome)
LEFT JOIN loads USING (municipio, regiao_nome)
