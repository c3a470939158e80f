"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from reviewlytics.llm.quality_rules import STOP_WORDS

_STOP_WORDS = sorted(
    {form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())}
)

QUALITY_VERDICTS = rf"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT row_no, start,
           word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts)
    WINDOW own AS (PARTITION BY row_no ORDER BY start)),
repeats AS (
    SELECT row_no, count(DISTINCT place) AS covered
    FROM (SELECT row_no, unnest([start, start + 1, start + 2]) AS place
          FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1))
    GROUP BY row_no),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS capitals,
           len([word FOR word IN words IF regexp_matches(word, '\p{{L}}')]) AS lettered,
           len([word FOR word IN words IF list_contains({_STOP_WORDS}, word)]) AS stops,
           len(lines) AS n_lines,
           len([line FOR line IN lines
                     IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')])
               AS bullets,
           len([line FOR line IN lines
                     IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS ellipses
    FROM parts LEFT JOIN repeats USING (row_no)),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'length', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(10 * capitals > 3 * word_chars, 'capitals', NULL),
        if(5 * lettered < 4 * n_words, 'lettered_words', NULL),
        if(50 * stops < n_words, 'stop_words', NULL),
        if(5 * n_dup_lines > 2 * n_lines, 'repeated_lines', NULL),
        if(10 * bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * ellipses > 3 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged"""
