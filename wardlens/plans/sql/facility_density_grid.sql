-- uses: current_facilities
SELECT
    cells_per_degree,
    floor(longitude::DECIMAL(38, 14) * cells_per_degree)::INTEGER AS cell_x,
    floor(latitude::DECIMAL(38, 14) * cells_per_degree)::INTEGER AS cell_y,
    count(*) AS facilities, count(*) FILTER (atende_sus) AS sus_facilities,
    sum(leitos)::BIGINT AS leitos, sum(leitos_sus)::BIGINT AS leitos_sus
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM current_facilities)
WHERE latitude IS NOT NULL
GROUP BY ALL
