SELECT
    column_name,
    count(*) - count(value) AS null_count,
    any_value(q1 - 1.5 * (q3 - q1)) AS lower_bound,
    any_value(q3 + 1.5 * (q3 - q1)) AS upper_bound,
    count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outside_fences,
    count(*) FILTER (outside) AS outside_range,
    count(*) FILTER (outside AND broken_ranges = 1) AS sole_cause
FROM (
    SELECT
        *,
        quantile_cont(value, 0.25) OVER (PARTITION BY column_name) AS q1,
        quantile_cont(value, 0.75) OVER (PARTITION BY column_name) AS q3,
        count_if(outside) OVER (PARTITION BY transactionid) AS broken_ranges
    FROM @range_checks
    WHERE transactionid IN (SELECT transactionid FROM @clean_table)
)
GROUP BY column_name
