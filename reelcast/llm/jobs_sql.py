"""DuckDB reference queries for the jobs that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')"

QUALITY_VERDICTS = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (
    SELECT doc_id, text, {_WORDS_SQL} AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS phrase
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
counts AS (
    SELECT doc_id, text, words, lines, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 10 * len(list_filter(words, lambda word: regexp_matches(word, '\pL'))) >= 7 * n_words
           AND 10 * len(regexp_extract_all(text, '[A-Z]')) <= 4 * strlen(text) AS kept
FROM counts
"""

# Computes the language_model_scores columns that depend only on token counts. Requires a table of held-out ids.
UNIGRAM_SCORES = f"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (SELECT doc_id, unnest(list_append({_WORDS_SQL}, '')) AS token FROM texts),
vocabulary AS (SELECT token, count(*) AS n FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM vocabulary)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN vocabulary USING (token), totals
GROUP BY doc_id, train_tokens
"""
