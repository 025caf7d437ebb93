SELECT
    parcelid,
    CASE fips
        WHEN 6037 THEN 'LA County'
        WHEN 6059 THEN 'Orange County'
        WHEN 6111 THEN 'Ventura County'
        ELSE regexp_replace(rtrim(printf('%.6f', fips), '0'), '\.$', '.0')
    END AS county_by_fips
FROM @parcels
