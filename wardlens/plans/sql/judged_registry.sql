-- Every registry row with the name that the rules leave it, and whether they delete it.
-- uses: rule_firings
SELECT
    e.*,
    left(e.co_unidade, 6) AS municipio,
    if(f.seq IS NULL, e.no_bairro, f.name) AS clean_name,
    f.seq IS NOT NULL AND f.name IS NULL AS deleted
FROM estabelecimentos e
LEFT JOIN (SELECT * FROM rule_firings WHERE is_last) f
    ON f.municipio = left(e.co_unidade, 6)
    AND f.spelling = e.no_bairro
    AND f.number IS NOT DISTINCT FROM e.nu_endereco
