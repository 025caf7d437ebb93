SELECT
    date_trunc('month', transactiondate)::DATE AS month_start,
    CASE WHEN county_by_fips LIKE '% County' THEN county_by_fips ELSE 'Unknown' END AS county,
    count(*) AS sale_count,
    avg(logerror) AS mean_logerror,
    sqrt(avg(logerror ** 2)) AS rms_logerror
FROM @sales
LEFT JOIN @recode_values USING (parcelid)
WHERE transactiondate IS NOT NULL AND logerror IS NOT NULL
GROUP BY ALL
