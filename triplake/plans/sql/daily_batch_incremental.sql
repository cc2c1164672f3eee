-- However the files were divided among the runs, the lake ends up as after one full build.
SELECT * FROM {{layer_totals}}
