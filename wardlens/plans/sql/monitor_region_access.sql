-- uses: facility_history, merge_bed_corrections, load_dim_periods, located_neighbourhoods
WITH months AS (
    SELECT ano, mes, make_date(ano, mes, 1) AS first_day, 12 * ano + mes AS month
    FROM load_dim_periods
), hospitals AS (
    SELECT
        month, bairro_cod_correios, qt_sus,
        if(latitude IS NULL, NULL, [
            cos(radians(latitude)) * cos(radians(longitude)),
            cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))
        ]) AS unit
    FROM merge_bed_corrections
    JOIN months ON competencia = printf('%04d/%02d', ano, mes)
    JOIN facility_history USING (co_unidade)
    WHERE qt_sus > 0
        AND coalesce(epoch_us(first_day) >= epoch_us(valid_from), true)
        AND coalesce(epoch_us(first_day) < epoch_us(valid_to), true)
), beds AS (
    SELECT month, bairro_cod_correios, sum(qt_sus) AS beds FROM hospitals GROUP BY ALL
), distances AS (
    SELECT
        month, n.bairro_cod_correios, 2 * 6371 * asin(min(list_distance(n.unit, h.unit)) / 2) AS km
    FROM located_neighbourhoods n
    CROSS JOIN (SELECT DISTINCT month, unit FROM hospitals WHERE unit IS NOT NULL) h
    WHERE populacao > 0
    GROUP BY ALL
), regions AS (
    SELECT
        municipio_cod_correios AS municipio, regiao_nome, ano, mes, months.month,
        sum(greatest(bairro_populacao, 0))::BIGINT AS populacao,
        coalesce(sum(beds), 0)::BIGINT AS leitos_sus,
        sum(bairro_populacao * now.km) / sum(bairro_populacao) FILTER (now.km >= 0) AS mean_km,
        coalesce(sum(bairro_populacao) FILTER (now.km <= 2), 0)::BIGINT AS near,
        coalesce(
            sum(bairro_populacao) FILTER (earlier.km <= 2 AND coalesce(now.km > 2, true)), 0
        )::BIGINT AS losing
    FROM localidades l
    CROSS JOIN months
    LEFT JOIN beds USING (month, bairro_cod_correios)
    LEFT JOIN distances now USING (month, bairro_cod_correios)
    LEFT JOIN distances earlier
        ON earlier.month = months.month - 1 AND earlier.bairro_cod_correios = l.bairro_cod_correios
    GROUP BY ALL
)
SELECT
    municipio, regiao_nome, ano, mes, populacao, leitos_sus,
    1e4 * leitos_sus / nullif(populacao, 0) AS leitos_sus_per_10k,
    mean_km AS mean_distance_km, near AS residents_within_2km,
    if(month - 1 IN (SELECT month FROM months), losing, NULL) AS residents_losing_access
FROM regions
