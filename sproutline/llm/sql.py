"""DuckDB reference queries that the tests use to cross-check corpus reports."""

QUALITY_LEDGER = r"""
WITH parted AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parted),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM placed WINDOW own AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS word_no FROM repeated) GROUP BY row_no
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
        len(list_filter(lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*([-*] |•)'))) AS n_bullet_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) AS n_ellipsis_lines
    FROM parted LEFT JOIN covered USING (row_no)
),
judged AS (
    SELECT *, [
        n_words < 50, 2 * n_repeat_words > n_words, 4 * n_symbols > n_words, 2 * n_capitals > word_chars,
        2 * n_letters < word_chars, 10 * n_dup_lines > 3 * n_lines,
        word_chars < 3 * n_words OR word_chars > 10 * n_words, 10 * n_symbols > n_words,
        10 * n_bullet_lines > 9 * n_lines, 10 * n_ellipsis_lines > 3 * n_lines
    ]::INT[] AS fails
    FROM measured
)
SELECT * EXCLUDE (fails),
    list_sum(list_transform(fails, lambda fail, place: fail << (place - 1)))::BIGINT AS failed_bits,
    list_sum(fails[:2]) > 0 AS base_failed, list_sum(fails[:5]) = 0 AND list_sum(fails[6:]) < 2 AS kept,
    '2-standard' AS policy
FROM judged"""
