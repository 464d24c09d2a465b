-- The bed rows that name a facility and a well-formed month, with their positive counts.
SELECT
    *,
    left(co_unidade, 6) AS municipio,
    make_date(left(competencia, 4)::INTEGER, right(competencia, 2)::INTEGER, 1) AS first_day,
    greatest(qt_exist, 0) AS beds,
    greatest(qt_sus, 0) AS sus_beds
FROM rl_estab_complementar
WHERE co_unidade IS NOT NULL AND regexp_full_match(competencia, '[0-9]{4}/(0[1-9]|1[0-2])')
