SELECT split_name, count(DISTINCT parcelid) AS row_count, count(DISTINCT column_name)::INTEGER AS column_count
FROM @parcel_cells
JOIN @parcel_splits USING (parcelid)
GROUP BY ALL
