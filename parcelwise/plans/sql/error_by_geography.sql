WITH areas AS (
    SELECT
        logerror,
        taxvaluedollarcnt,
        unnest(['zip', 'block', 'zoning_code']) AS area_type,
        unnest([regionidzip::VARCHAR, printf('%.6f', rawcensustractandblock), propertycountylandusecode]) AS area
    FROM @sold_parcels
    WHERE logerror IS NOT NULL
)
SELECT
    area_type,
    area,
    count(*) AS sale_count,
    avg(logerror) AS mean_logerror,
    avg(abs(logerror)) AS mean_abs_logerror,
    median(taxvaluedollarcnt) AS median_home_value
FROM areas
WHERE area IS NOT NULL
GROUP BY ALL
