-- uses: rule_firings
SELECT
    r.seq, r.co_municipio AS municipio, r.bairro_destino IS NULL AS deletes,
    count(e.co_unidade) AS rows_hit, count(DISTINCT e.co_unidade) AS facilities_hit
FROM regras_bairro r
LEFT JOIN rule_firings f ON f.seq = r.seq
LEFT JOIN estabelecimentos e
    ON f.municipio = left(e.co_unidade, 6)
    AND f.spelling = e.no_bairro
    AND f.number IS NOT DISTINCT FROM e.nu_endereco
GROUP BY ALL
