-- Only the city's own rules run, so rows that other cities' rules delete still name provider types.
-- uses: judged_registry, service_links, accreditation_links
WITH providers AS (
    SELECT min(tipo_prestador) AS nome
    FROM judged_registry
    WHERE NOT deleted OR municipio <> '431490'
    GROUP BY lower(tipo_prestador)
), services AS (
    SELECT parent AS id, count(*) AS links FROM service_links GROUP BY parent
), accreditations AS (
    SELECT parent AS id, count(*) AS links FROM accreditation_links GROUP BY parent
)
SELECT
    regiao_nome, regiao_descricao, p.nome AS tipo_prestador, count(*) AS capacity_rows,
    sum(leitos)::BIGINT AS leitos, sum(leitos_sus)::BIGINT AS leitos_sus,
    coalesce(sum(s.links), 0)::BIGINT AS service_rows,
    coalesce(sum(a.links), 0)::BIGINT AS accreditation_rows
FROM month_capacity c
JOIN providers p ON lower(p.nome) = lower(c.tipo_prestador)
LEFT JOIN services s USING (id)
LEFT JOIN accreditations a USING (id)
WHERE municipio = '431490'
GROUP BY regiao_nome, regiao_descricao, p.nome
