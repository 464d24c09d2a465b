-- uses: located_neighbourhoods, located_facilities
WITH hospitals AS (
    SELECT * FROM located_facilities WHERE leitos_sus > 0
), ways AS (
    SELECT
        n.bairro_cod_correios, n.populacao, h.co_unidade,
        2 * 6371 * asin(list_distance(n.unit, h.unit) / 2) AS km
    FROM located_neighbourhoods n
    JOIN hospitals h ON n.populacao > 0
), choices AS (
    SELECT
        co_unidade, populacao, km,
        lead(co_unidade) OVER by_distance AS fallback,
        lead(km) OVER by_distance AS next_km
    FROM ways
    WINDOW by_distance AS (PARTITION BY bairro_cod_correios ORDER BY round(km, 9), co_unidade)
    QUALIFY row_number() OVER by_distance = 1
), main_fallbacks AS (
    SELECT co_unidade, fallback AS main_fallback, sum(populacao)::BIGINT AS fallback_residents
    FROM choices
    WHERE fallback IS NOT NULL
    GROUP BY co_unidade, fallback
    QUALIFY row_number() OVER (PARTITION BY co_unidade ORDER BY sum(populacao) DESC, fallback) = 1
)
SELECT
    co_unidade, municipio, leitos_sus,
    count(populacao) AS neighbourhoods,
    coalesce(sum(populacao), 0)::BIGINT AS residents,
    coalesce(sum(populacao) FILTER (km <= 10 AND coalesce(next_km > 10, true)), 0)::BIGINT
        AS residents_cut_off,
    sum(populacao * (next_km - km)) / sum(populacao) AS mean_extra_km,
    max(next_km - km) AS max_extra_km,
    main_fallback, fallback_residents
FROM hospitals
LEFT JOIN choices USING (co_unidade)
LEFT JOIN main_fallbacks USING (co_unidade)
GROUP BY co_unidade, municipio, leitos_sus, main_fallback, fallback_residents
