-- uses: rule_firings
WITH ways AS (
    SELECT
        municipio, spelling, number,
        string_agg(seq::VARCHAR, ' > ' ORDER BY step) AS rules,
        max(name) FILTER (is_last) AS clean_name
    FROM rule_firings
    GROUP BY ALL
)
SELECT municipio, no_bairro, rules, clean_name, count(*) AS row_count
FROM estabelecimentos
JOIN ways
    ON municipio = left(co_unidade, 6)
    AND spelling = no_bairro
    AND number IS NOT DISTINCT FROM nu_endereco
GROUP BY ALL
