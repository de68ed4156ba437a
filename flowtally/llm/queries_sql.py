"""DuckDB SQL for the rule-based columns of the corpus queries.

Columns that depend on a model or fitted parameters are not covered. Each query returns one row per
document.
"""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"

# The holdout split uses the CRC-32 of the id's decimal string, computed bit by bit.
UNIGRAM_SCORES = f"""
WITH spelled AS (
    SELECT doc_id, list_append(regexp_extract_all({_LOWER}, {_WORD}), '') AS tokens,
        flatten([[(ord(digit) >> place) & 1 FOR place IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
), checked AS MATERIALIZED (
    SELECT doc_id, tokens, xor(4294967295, list_reduce(list_prepend(4294967295, bits),
        lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384))) % 10 = 0 AS held_out
    FROM spelled
), tokens AS (SELECT doc_id, held_out, unnest(tokens) AS token FROM checked),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

TEXT_STATISTICS = f"""
WITH parts AS (
    SELECT doc_id, {_TEXT} AS whole, regexp_extract_all(whole, {_WORD}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), twice AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM twice)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""

COMMON_LICENSE_NOTICES = rf"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM parts
), labelled AS (
    SELECT doc_id, place, CASE word || ' ' || lead(word) OVER onward
        WHEN 'apache license' THEN 'apache' WHEN 'cc by' THEN 'cc-by' WHEN 'mit license' THEN 'mit'
        WHEN 'gnu general' THEN CASE lead(word, 2) OVER onward || ' ' || lead(word, 3) OVER onward
            WHEN 'public license' THEN 'gpl' END
        END AS family
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(words) AS n_words, count(family) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM parts LEFT JOIN (FROM labelled WHERE family IS NOT NULL) USING (doc_id)
GROUP BY ALL
"""

GENERIC_SECRET_COUNTS = f"""
SELECT doc_id,
    len([value FOR value IN regexp_extract_all({_LOWER},
        '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2)
        IF length(value) >= 8]) AS n_assign,
    len([id FOR id IN regexp_extract_all({_TEXT}, 'AKIA[A-Z0-9]+') IF length(id) >= 16])
        AS n_access,
    len([run FOR run IN regexp_extract_all({_TEXT}, '[0-9a-f]+') IF length(run) >= 32]) AS n_hex
FROM documents
"""

SOURCE_SIZES = f"""
SELECT doc_id, len(regexp_extract_all({_TEXT}, {_WORD})) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
