SELECT
    cell_row,
    cell_column,
    (cell_row + 0.5::DOUBLE) / 100 AS centre_latitude,
    (cell_column + 0.5::DOUBLE) / 100 AS centre_longitude,
    count(*) AS sale_count,
    count(DISTINCT parcelid) AS parcel_count,
    avg(logerror) AS mean_logerror,
    avg(taxvaluedollarcnt) AS mean_home_value
FROM (
    SELECT *, floor(latitude / 10000)::BIGINT AS cell_row, floor(longitude / 10000)::BIGINT AS cell_column
    FROM @sold_parcels
    WHERE logerror + latitude + longitude IS NOT NULL
)
GROUP BY cell_row, cell_column
