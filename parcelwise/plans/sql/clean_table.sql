WITH cells AS @extract_cells,
dense_rows AS (
    SELECT transactionid
    FROM cells
    WHERE column_name IN (SELECT column_name FROM cells GROUP BY ALL HAVING count_if(NOT filled) * 5 <= count(*))
    GROUP BY ALL
    HAVING count_if(filled) >= floor(0.8 * count(*))
)
SELECT h.* REPLACE (
    t.parcel_id AS parcel_id, c.county_by_fips AS county_by_fips, t.blockgroup_assignment AS blockgroup_assignment
)
FROM @select_rename h
JOIN @cast_identifiers t ON t.parcel_id = h.parcel_id::VARCHAR
JOIN @recode_values c ON c.parcelid = h.parcel_id
WHERE h.living_sq_feet >= 50 AND h.transactionid IN (SELECT transactionid FROM dense_rows)
