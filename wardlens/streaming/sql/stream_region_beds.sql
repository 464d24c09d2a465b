-- uses: dated_bed_rows, current_facilities, region_residents
SELECT
    municipio, regiao_nome, competencia, count(*) AS bed_rows,
    sum(beds)::BIGINT AS leitos, sum(sus_beds)::BIGINT AS leitos_sus,
    1e4 * sum(sus_beds) / max(residents) AS leitos_sus_per_10k
FROM dated_bed_rows
JOIN current_facilities USING (co_unidade, municipio)
JOIN region_residents USING (municipio, regiao_nome)
GROUP BY ALL
