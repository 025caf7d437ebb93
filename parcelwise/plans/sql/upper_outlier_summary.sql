SELECT
    column_name AS feature,
    high AS upper_bound,
    count(*) AS total_outliers,
    (row_number() OVER (ORDER BY count(*) DESC, column_name))::INTEGER AS position
FROM @fenced_values
WHERE value > high
GROUP BY column_name, high
