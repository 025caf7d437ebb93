WITH records AS MATERIALIZED (
    SELECT map(list(column_name), list(field)) AS fields
    FROM @export_fields
    GROUP BY line_id
    HAVING bool_and(
        CASE
            WHEN field IS NULL OR column_name IN ('propertycountylandusecode', 'transactiondate') THEN true
            WHEN column_name IN ('row_index', 'parcelid') THEN field_type = 'bigint'
            ELSE field_type <> 'string'
        END
    )
)
SELECT
    fields['row_index']::BIGINT AS row_index,
    fields['parcelid']::BIGINT AS parcelid,
    fields['taxvaluedollarcnt']::DOUBLE AS taxvaluedollarcnt,
    fields['logerror']::DOUBLE AS logerror,
    fields['bathroomcnt']::DOUBLE AS bathroomcnt,
    fields['bedroomcnt']::DOUBLE AS bedroomcnt,
    fields['calculatedfinishedsquarefeet']::DOUBLE AS calculatedfinishedsquarefeet,
    fields['fips']::DOUBLE AS fips,
    fields['latitude']::DOUBLE AS latitude,
    fields['longitude']::DOUBLE AS longitude,
    fields['lotsizesquarefeet']::DOUBLE AS lotsizesquarefeet,
    fields['propertycountylandusecode']::VARCHAR AS propertycountylandusecode,
    fields['rawcensustractandblock']::DOUBLE AS rawcensustractandblock,
    fields['transactiondate']::VARCHAR AS transactiondate,
    fields['yearbuilt']::DOUBLE AS yearbuilt
FROM records
