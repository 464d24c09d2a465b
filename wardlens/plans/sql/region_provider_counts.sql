-- uses: month_capacity
SELECT municipio, regiao_nome, regiao_descricao, tipo_prestador, count(*) AS capacity_rows
FROM month_capacity
GROUP BY ALL
