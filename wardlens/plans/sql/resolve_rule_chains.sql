-- uses: rule_firings, official_names
WITH chains AS (
    SELECT
        r.seq, f.municipio, count(*)::INTEGER AS rules_fired,
        NOT bool_or(f.seq = r.seq) AS shadowed, max(f.name) FILTER (f.is_last) AS final_name
    FROM regras_bairro r
    JOIN rule_firings f
        ON f.municipio = r.co_municipio
        AND f.spelling = r.bairro_origem
        AND f.number IS NOT DISTINCT FROM r.nu_endereco
    GROUP BY r.seq, f.municipio
)
SELECT
    c.*,
    CASE
        WHEN final_name IS NULL THEN 'deleted'
        WHEN o.bairro_nome IS NULL THEN 'unknown'
        ELSE 'known'
    END AS status
FROM chains c
LEFT JOIN official_names o ON o.municipio = c.municipio AND o.bairro_nome = c.final_name
