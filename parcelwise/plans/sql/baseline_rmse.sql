SELECT split_name, count(*) AS row_count, baseline, sqrt(avg((logerror - baseline) ** 2)) AS rmse
FROM (
    SELECT *, round_even(avg(logerror) OVER (PARTITION BY split_name), 4) AS baseline
    FROM @prepare_homes
    WHERE logerror IS NOT NULL AND split_name <> 'test'
)
GROUP BY split_name, baseline
