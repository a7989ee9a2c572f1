"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# The ``quality_verdicts`` columns that don't depend on the configured thresholds.
TEXT_STATISTICS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_EXPR} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    len(words) < 50 OR 2 * coalesce(n, 0) > len(words) AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM words),
judged AS (
    SELECT doc_id, place, word,
        place + 20 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
            AS is_repeat
    FROM windows),
marked AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS is_removed
    FROM judged),
cut AS (
    SELECT doc_id, count(*) FILTER (is_removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM marked GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN cut USING (doc_id)
"""
