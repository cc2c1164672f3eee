-- Each order line with the list of its unquoted fields; an empty field is null.
SELECT line_no, line_text,
       [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM order_csv_lines
