SELECT * FROM yellow_tripdata WHERE src_file NOT IN (SELECT src_file FROM yellow_reissued)
UNION ALL BY NAME
SELECT * FROM yellow_reissued
