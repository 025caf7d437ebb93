-- The three type names happen to sort from narrowest to widest.
SELECT
    file_name,
    column_name,
    count(*) AS record_count,
    count(*) - count(field) AS empty_count,
    max(field_type) AS file_type,
    max(max(field_type)) OVER (PARTITION BY column_name) AS overall_type
FROM @export_fields
WHERE column_name <> 'row_index'
GROUP BY file_name, column_name
