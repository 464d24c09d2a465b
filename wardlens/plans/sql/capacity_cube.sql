-- uses: month_capacity
SELECT
    municipio, regiao_nome, tipo_estabelecimento, tipo_prestador, atende_sus,
    count(*) AS capacity_rows, count(DISTINCT codigo_unidade) AS facilities,
    sum(leitos)::BIGINT AS leitos, sum(leitos_sus)::BIGINT AS leitos_sus
FROM month_capacity
GROUP BY municipio, CUBE (regiao_nome, tipo_estabelecimento, tipo_prestador, atende_sus)
