SELECT
    column_name,
    'double' AS column_type,
    round_even(q3 - q1, 5) AS iqr,
    round_even(low, 5) AS lower_bound,
    count(*) FILTER (value < low) AS lower_outliers,
    round_even(high, 5) AS upper_bound,
    count(*) FILTER (value > high) AS upper_outliers
FROM @fenced_values
WHERE is_measure
GROUP BY column_name, q1, q3, low, high
