WITH periods AS (
    SELECT
        logerror,
        unnest(['week', 'month', 'two_months', 'quarter', 'half_year']) AS period_type,
        unnest([
            date_trunc('week', transactiondate)::DATE,
            date_trunc('month', transactiondate)::DATE,
            time_bucket(INTERVAL 2 MONTH, transactiondate),
            date_trunc('quarter', transactiondate)::DATE,
            time_bucket(INTERVAL 6 MONTH, transactiondate)
        ]) AS period_start
    FROM @sales
    WHERE transactiondate IS NOT NULL AND logerror IS NOT NULL
)
SELECT
    period_type,
    period_start,
    count(*) AS sale_count,
    avg(logerror) AS mean_logerror,
    median(logerror) AS median_logerror,
    sqrt(avg(logerror ** 2)) AS rms_logerror
FROM periods
GROUP BY ALL
