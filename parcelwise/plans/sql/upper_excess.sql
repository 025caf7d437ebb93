SELECT
    transactionid,
    logerror,
    q3 + 1.5 * (q3 - q1) AS upper_bound,
    CASE WHEN logerror IS NOT NULL THEN greatest(logerror - upper_bound, 0) END AS excess
FROM (SELECT *, quantile_cont(logerror, 0.25) OVER () AS q1, quantile_cont(logerror, 0.75) OVER () AS q3 FROM @sales)
