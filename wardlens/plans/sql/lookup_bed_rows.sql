FROM rl_estab_complementar WHERE (co_unidade, competencia) = ('4314900000001', '2024/03')
