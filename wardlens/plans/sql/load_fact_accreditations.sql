-- uses: accreditation_links
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY parent, member) AS copy_number
    FROM accreditation_links
)
SELECT
    uuid_of(['fact_estabelecimentos_habilitacoes', parent, member, copy_number::VARCHAR]) AS id,
    * EXCLUDE (parent, member, copy_number)
FROM numbered
