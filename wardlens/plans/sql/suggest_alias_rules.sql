-- uses: unmatched_neighbourhoods
WITH folded AS (
    SELECT
        municipio, no_bairro, bairro_cod_correios, bairro_nome,
        regexp_extract_all(trim(upper(strip_accents(no_bairro)), ' '), '(?s).') AS typed,
        regexp_extract_all(trim(upper(strip_accents(bairro_nome)), ' '), '(?s).') AS official
    FROM unmatched_neighbourhoods
    JOIN localidades ON municipio_cod_correios = municipio
), distances AS (
    -- DuckDB counts edits in bytes, so each character is first replaced by a one-byte stand-in.
    SELECT
        *,
        levenshtein(
            array_to_string([chr(list_position(typed || official, c)) FOR c IN typed], ''),
            array_to_string([chr(list_position(typed || official, c)) FOR c IN official], '')
        )::INTEGER AS edit_distance
    FROM folded
    WHERE abs(len(typed) - len(official)) <= 2
), closest AS (
    SELECT * FROM distances
    WHERE edit_distance <= 2
    QUALIFY rank() OVER (PARTITION BY municipio, no_bairro ORDER BY edit_distance) = 1
)
SELECT
    municipio, no_bairro,
    min(bairro_cod_correios) AS bairro_cod_correios,
    arg_min(bairro_nome, bairro_cod_correios) AS bairro_nome,
    min(edit_distance) AS edit_distance,
    count(edit_distance) AS tied_candidates
FROM unmatched_neighbourhoods
LEFT JOIN closest USING (municipio, no_bairro)
GROUP BY ALL
