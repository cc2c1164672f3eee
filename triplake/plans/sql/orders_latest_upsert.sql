WITH lines AS (SELECT *, try_strptime(fields[5], '%Y-%m-%d %H:%M:%S') AS parsed FROM {{order_fields}})
SELECT fields[7] AS CustomerID, line_no, fields[1] AS OrderNo, fields[2] AS Sku, fields[3] AS Description,
       if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = fields[5], parsed, NULL) AS ordered_at
FROM lines
WHERE CustomerID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ordered_at DESC NULLS LAST, line_no DESC) = 1
