SELECT column_name, count(value) AS value_count, q1, median(value) AS median, q3
FROM @fenced_values
WHERE is_measure
GROUP BY ALL
