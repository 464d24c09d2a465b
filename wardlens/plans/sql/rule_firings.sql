-- Every rule that fires, in order, on each spelling and street number of the registry or the rules.
WITH RECURSIVE starts AS (
    SELECT left(co_unidade, 6) AS municipio, no_bairro AS spelling, nu_endereco AS number
    FROM estabelecimentos
    UNION
    SELECT co_municipio, bairro_origem, nu_endereco FROM regras_bairro
), walk AS (
    SELECT *, 0 AS step, NULL::BIGINT AS seq, spelling AS name FROM starts
    UNION ALL
    SELECT municipio, spelling, number, step + 1, r.seq, r.bairro_destino
    FROM walk w
    JOIN regras_bairro r ON r.co_municipio = w.municipio AND r.bairro_origem = w.name
    WHERE (w.seq IS NULL OR r.seq > w.seq) AND (r.nu_endereco IS NULL OR r.nu_endereco = w.number)
    QUALIFY row_number() OVER (PARTITION BY municipio, spelling, number ORDER BY r.seq) = 1
)
SELECT *, step = max(step) OVER (PARTITION BY municipio, spelling, number) AS is_last
FROM walk
WHERE step > 0
