WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, lang, coalesce(text, '') AS body FROM documents
), parts AS MATERIALIZED (
    SELECT *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), windows AS (
    SELECT row_no, unnest(range(len(words))) AS start, unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM parts
), repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS n
    FROM (SELECT * FROM windows WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, a, b, c) > 1),
         range(3) AS steps(step)
    GROUP BY row_no
), counts AS (
    SELECT doc_id, body, lines, len(words) AS n_words, coalesce(n, 0) AS n_repeat_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           CASE WHEN lang IN ('de', 'en', 'es', 'fr') THEN len(list_filter(words, lambda word: contains(
               ' der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als'
               || ' the of and to a in is that it for was on with as be by at this are from have'
               || ' de la que el en y a los del se las por un para con no una su al es'
               || ' de la le et les des en un du une que est pour qui dans par pas sur au avec ',
               ' ' || lower(word) || ' '))) END AS n_stop_words
    FROM parts LEFT JOIN repeats USING (row_no)
), judged AS (
    SELECT *, nullif(n_words, 0) AS per_word, nullif(word_chars, 0) AS per_char, nullif(len(lines), 0) AS per_line,
           list_filter([
               if(n_words < 50, 'words', NULL),
               if(word_chars / per_word NOT BETWEEN 2.5 AND 12, 'word_length', NULL),
               if(n_repeat_words / per_word > 0.5, 'repeated_words', NULL),
               if(n_symbols / per_word > 0.1, 'symbols', NULL),
               if(n_stop_words / per_word < 0.03, 'stop_words', NULL),
               if(len(regexp_extract_all(body, '\p{Lu}')) / per_char > 0.3, 'capitals', NULL),
               if(len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) / per_char > 0.4, 'non_letters', NULL),
               if(n_dup_lines / per_line > 0.5, 'repeated_lines', NULL),
               if(len(list_filter(lines, lambda line: regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]'))) / per_line > 0.9,
                  'bullet_lines', NULL),
               if(len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) / per_line > 0.3,
                  'ellipsis_lines', NULL)
           ], lambda measure: measure IS NOT NULL) AS failed
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, len(failed) = 0 AS kept, failed
FROM judged
