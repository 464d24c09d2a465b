-- The capacity rows of the study month.
-- uses: capacity_rows
SELECT * FROM capacity_rows WHERE ano = 2024 AND mes = 3
