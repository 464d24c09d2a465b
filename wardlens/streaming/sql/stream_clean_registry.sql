-- uses: judged_registry, official_names
SELECT
    co_unidade, dt_atualizacao, no_bairro AS no_bairro_original, clean_name AS no_bairro,
    if(deleted, 'deleted', if(bairro_nome IS NULL, 'quarantined', 'accepted')) AS route
FROM judged_registry j
LEFT JOIN official_names o ON o.municipio = j.municipio AND o.bairro_nome = j.clean_name
