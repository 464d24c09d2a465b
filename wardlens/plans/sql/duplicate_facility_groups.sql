WITH RECURSIVE tidy AS (
    SELECT
        co_unidade, left(co_unidade, 6) AS municipio,
        nullif(lower(trim(no_logradouro, ' ')), '') AS street,
        nullif(nullif(lower(trim(nu_endereco, ' ')), ''), 's/n') AS number,
        nullif(lower(trim(no_fantasia, ' ')), '') AS trade_name,
        nullif(lower(trim(no_razao_social, ' ')), '') AS legal_name
    FROM estabelecimentos
), links AS (
    SELECT DISTINCT a.co_unidade AS code, b.co_unidade AS other
    FROM tidy a
    JOIN tidy b USING (municipio, street, number)
    WHERE a.co_unidade <> b.co_unidade
        AND (a.trade_name = b.trade_name OR a.legal_name = b.legal_name)
), connected AS (
    SELECT code, code AS other FROM links
    UNION
    SELECT c.code, l.other FROM connected c JOIN links l ON l.code = c.other
)
SELECT code AS co_unidade, min(other) AS group_code, count(*) AS group_size
FROM connected
GROUP BY code
