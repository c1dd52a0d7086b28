-- uses: checked_lines
SELECT feed, file_name, count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_rows
FROM checked_lines WHERE NOT suffix(feed, '_rates') GROUP BY ALL
