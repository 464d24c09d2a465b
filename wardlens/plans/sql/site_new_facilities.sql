-- uses: located_neighbourhoods, facilities_within_reach
WITH RECURSIVE uncovered AS (
    SELECT n.*
    FROM located_neighbourhoods n
    JOIN facilities_within_reach r USING (bairro_cod_correios)
    WHERE n.populacao > 0 AND r.leitos_sus = 0
), picks AS (
    SELECT
        municipio, 0 AS pick_number, NULL::BIGINT AS bairro_cod_correios,
        0::BIGINT AS newly_covered, sum(populacao)::BIGINT AS still_uncovered,
        []::BIGINT[] AS covered
    FROM uncovered
    GROUP BY municipio
    UNION ALL
    SELECT
        municipio, pick_number + 1, s.bairro_cod_correios, sum(u.populacao),
        still_uncovered - sum(u.populacao), covered || list(u.bairro_cod_correios)
    FROM picks
    JOIN located_neighbourhoods s USING (municipio)
    JOIN uncovered u USING (municipio)
    WHERE pick_number < 5
        AND NOT list_contains(covered, u.bairro_cod_correios)
        AND list_distance(s.unit, u.unit) <= 2 * sin(2 / 6371 / 2)
    GROUP BY municipio, pick_number, s.bairro_cod_correios, still_uncovered, covered
    QUALIFY 1 = row_number() OVER (
        PARTITION BY municipio ORDER BY sum(u.populacao) DESC, s.bairro_cod_correios
    )
)
SELECT * EXCLUDE (covered) FROM picks WHERE pick_number > 0
