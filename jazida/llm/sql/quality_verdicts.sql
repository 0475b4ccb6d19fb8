WITH texts AS MATERIALIZED $document_words,
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
counted AS (SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated
    FROM counted
),
by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (repeated) AS n_repeat_words,
        count(*) FILTER (NOT regexp_matches(word, '\pL')) AS letterless,
        count(*) FILTER (regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}'))
            AS capitals
    FROM texts LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
),
measured AS (
    SELECT by_word.*, len(regexp_extract_all(text, '[#*$$%&|<>]')) AS n_symbols,
        [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM texts JOIN by_word USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 5 * letterless <= n_words
        AND 2 * capitals <= n_words AS kept
FROM measured
