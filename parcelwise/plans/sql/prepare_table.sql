WITH cells AS (
    SELECT * FROM @extract_cells
    WHERE column_name NOT IN ('landtaxvaluedollarcnt', 'structuretaxvaluedollarcnt', 'taxamount')
)
SELECT
    transactionid,
    count_if(filled)::INTEGER AS filled_count,
    string_agg(column_name, ',' ORDER BY column_name) AS kept_columns
FROM cells
WHERE column_name IN (
    SELECT column_name FROM cells GROUP BY ALL HAVING count_if(filled) >= round_even(0.5 * count(*), 0)
)
GROUP BY ALL
HAVING count_if(filled) >= round_even(0.75 * count(*), 0)
