"""DuckDB reference SQL for the corpus queries, used to compute expected results for the Spark jobs."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), twice AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM twice) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 10 * n_symbols <= n_words
        AND 2 * len(regexp_extract_all(content, '\p{Lu}{2,}')) <= n_words
        AND 10 * len([word FOR word IN words IF regexp_matches(word, '\p{L}')]) >= 7 * n_words
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) <= 9 * len(lines)
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) <= 3 * len(lines) AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
"""
