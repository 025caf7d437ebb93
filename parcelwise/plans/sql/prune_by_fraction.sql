SELECT
    parcelid,
    count_if(filled)::INTEGER AS filled_count,
    string_agg(column_name, ',' ORDER BY column_name) AS kept_columns
FROM @parcel_cells
WHERE column_name IN (SELECT column_name FROM @null_profile WHERE null_fraction <= 1 - 0.8::DOUBLE)
GROUP BY ALL
HAVING count_if(filled) >= floor(0.75 * count(*))
