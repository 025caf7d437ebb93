-- The split of every parcel id on the roll or among the sales.
SELECT parcelid, CASE WHEN draw < 0.20 THEN 'test' WHEN draw < 0.44 THEN 'validate' ELSE 'train' END AS split_name
FROM (
    SELECT parcelid, ('0x' || left(md5('123:' || parcelid), 8))::BIGINT / 4294967296 AS draw
    FROM (SELECT parcelid FROM properties_2017 UNION SELECT parcelid FROM predictions_2017)
    WHERE parcelid IS NOT NULL
)
