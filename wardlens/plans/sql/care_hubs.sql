-- uses: located_facilities
WITH RECURSIVE links AS (
    SELECT a.co_unidade AS code, b.co_unidade AS other
    FROM located_facilities a
    JOIN located_facilities b ON b.unit[3] BETWEEN a.unit[3] - 2e-5 AND a.unit[3] + 2e-5
    WHERE list_distance(a.unit, b.unit) <= 2 * sin(0.1 / 6371 / 2)
), reached AS (
    SELECT code AS origin, code FROM links GROUP BY code HAVING code = min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (code)
), members AS (
    SELECT code AS co_unidade, min(origin) AS hub_code FROM reached GROUP BY code
)
SELECT
    hub_code, count(*) AS facilities, count(*) FILTER (atende_sus) AS sus_facilities,
    sum(leitos)::BIGINT AS leitos, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM members
JOIN located_facilities USING (co_unidade)
GROUP BY hub_code
HAVING count(*) >= 5
