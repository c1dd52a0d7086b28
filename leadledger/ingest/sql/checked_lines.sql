-- Every data line with its fields f, and with a reason if it is rejected.
-- uses: export_fields, export_lines
WITH split AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line, ';')] AS f
    FROM export_lines
    WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')
), tested AS (
    SELECT *, f[position] AS v,
           v IS NULL OR CASE type
               WHEN '' THEN true
               WHEN 'int' THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS INT) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS BIGINT) IS NOT NULL
               WHEN 'money' THEN regexp_full_match(v, '-?0*\d{1,12}(\.\d{1,8})?')
               WHEN 'date' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d')
                   AND year(try_strptime(v, '%Y-%m-%d')) > 0
               WHEN 'time' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   AND year(try_strptime(v, '%Y-%m-%d %H:%M:%S')) > 0
               WHEN 'day_first_date' THEN regexp_full_match(v, '\d\d?-\d\d?-\d{4}')
                   AND year(try_strptime(v, '%d-%m-%Y')) > 0
               ELSE regexp_full_match(v, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?:\d\d?')
                   AND year(try_strptime(v, '%d-%m-%Y %H:%M:%S')) > 0
           END AS fits
    FROM split JOIN export_fields USING (feed)
), first_faults AS (
    SELECT feed, seq, file_name, line_no, line, f, count(*) = len(f) AS complete,
           arg_min({'name': name, 'type': type}, position) FILTER (fits IS NOT TRUE) AS bad
    FROM tested
    GROUP BY feed, seq, file_name, line_no, line, f
)
SELECT * EXCLUDE (complete, bad),
       CASE WHEN NOT complete THEN 'field_count'
            WHEN bad.type IN ('int', 'bigint', 'money') THEN 'bad_number'
            WHEN bad IS NOT NULL THEN 'bad_time' END AS reason,
       CASE WHEN complete THEN bad.name END AS bad_column
FROM first_faults
