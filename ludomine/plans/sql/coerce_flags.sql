-- uses: coerce_numbers
SELECT row_id, if(COLUMNS('^(is_reimplementation|crowdfunded|cat_.*)$') >= 1, 1, 0) AS "\1"
FROM coerce_numbers
