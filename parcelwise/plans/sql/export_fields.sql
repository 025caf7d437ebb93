-- One row per field of each well-quoted export record, with the narrowest type that can hold it.
WITH records AS (
    SELECT line_id, file_name, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS written
    FROM export_lines
    WHERE line_text NOT LIKE ',parcelid,%'
        AND regexp_full_match(line_text || ',', '(?:("(?:[^"]|"")*"|[^,"]*),){15}')
),
fields AS (
    SELECT
        line_id,
        file_name,
        unnest([
            'row_index', 'parcelid', 'taxvaluedollarcnt', 'logerror', 'bathroomcnt', 'bedroomcnt',
            'calculatedfinishedsquarefeet', 'fips', 'latitude', 'longitude', 'lotsizesquarefeet',
            'propertycountylandusecode', 'rawcensustractandblock', 'transactiondate', 'yearbuilt'
        ]) AS column_name,
        unnest(written) AS written
    FROM records
)
SELECT
    line_id,
    file_name,
    column_name,
    nullif(CASE WHEN written LIKE '"%' THEN replace(written[2:-2], '""', '"') ELSE written END, '') AS field,
    CASE
        WHEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN field IS NULL OR regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
        ELSE 'string'
    END AS field_type
FROM fields
