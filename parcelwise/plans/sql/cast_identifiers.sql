SELECT
    parcelid::VARCHAR AS parcel_id,
    regexp_replace(rtrim(printf('%.6f', rawcensustractandblock), '0'), '\.$', '.0') AS blockgroup_assignment
FROM @parcels
