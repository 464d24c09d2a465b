"""Reference DuckDB queries for jobs with exactly specified results. Not designed to scale."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

REPEATED_SPAN_REPORT = """
WITH encoded AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), chunks AS (
    SELECT doc_id, unnest(range(0, n_bytes, 256)) AS first,
        unnest([digits[2 * i + 1:2 * (i + 256 + 49)] FOR i IN range(0, n_bytes, 256)]) AS digits
    FROM encoded
), windows AS (
    SELECT doc_id, first + i AS place, digits[2 * i + 1:2 * i + 100] AS bytes
    FROM (SELECT *, unnest(range(least(strlen(digits) // 2, 256))) AS i FROM chunks)
), judged AS (
    SELECT doc_id, place, bytes[1:2] AS byte,
        strlen(bytes) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY bytes) AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
), edged AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM encoded LEFT JOIN edged USING (doc_id)
GROUP BY doc_id, n_bytes
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, words, count(*) AS a
    FROM (
        SELECT lang,
            unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 5) sizes(size)
    )
    GROUP BY ALL HAVING count(*) >= 30
), scored AS (
    SELECT lang, cuts.words, cuts.a, first.a AS l, rest.a AS r,
        (2000000 * cuts.a::HUGEINT // (first.a + rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) cuts
    JOIN frequent first USING (lang) JOIN frequent rest USING (lang)
    WHERE first.words = cuts.words[:k] AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY lang, cuts.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, words[i:j] AS words, a AS around
    FROM frequent, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= len(frequent.words) AND j - i + 1 < len(frequent.words)
)
SELECT lang,
    row_number() OVER (
        PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')
    ) AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM inside
    WHERE inside.lang = scored.lang AND inside.words = scored.words AND 100 * around >= 80 * a
)
QUALIFY rank <= 2000
"""
