SELECT line_no, line_text,
       CASE WHEN line_text = '' THEN 'empty_line'
            WHEN len(fields) != 8 THEN 'field_count'
            WHEN regexp_full_match(fields[4], '-?[0-9]{1,18}') IS NOT TRUE THEN 'bad_quantity'
            WHEN (strftime(try_strptime(fields[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = fields[5])
                IS NOT TRUE THEN 'bad_time'
            WHEN regexp_full_match(fields[6], '-?[0-9]+(\.[0-9]+)?') IS NOT TRUE THEN 'bad_price'
            WHEN fields[7] IS NULL THEN 'no_customer'
       END AS reason
FROM {{order_fields}}
WHERE reason IS NOT NULL
