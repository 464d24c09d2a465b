-- uses: judged_registry
SELECT * EXCLUDE (municipio, clean_name, deleted) REPLACE (clean_name AS no_bairro)
FROM judged_registry
WHERE NOT deleted
