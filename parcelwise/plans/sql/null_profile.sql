SELECT
    *,
    null_count / row_count AS null_fraction,
    (row_number() OVER (ORDER BY null_count DESC, column_name))::INTEGER AS position
FROM (
    SELECT column_name, count(*) AS row_count, count(*) FILTER (NOT filled) AS null_count
    FROM @parcel_cells
    GROUP BY ALL
)
