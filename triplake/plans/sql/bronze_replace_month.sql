SELECT nullif(regexp_extract(src_file, '_([0-9]{4})-([0-9]{2})\.parquet$', 1), '') AS year,
       nullif(regexp_extract(src_file, '_([0-9]{4})-([0-9]{2})\.parquet$', 2), '') AS month,
       count(*) AS row_count,
       sum(total_amount) AS total_amount,
       bool_or(src_file IN (SELECT src_file FROM yellow_reissued)) AS reloaded
FROM {{yellow_after_reissue}}
GROUP BY 1, 2
