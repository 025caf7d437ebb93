SELECT
    h.* EXCLUDE (transaction_date),
    monthname(transaction_date) AS transaction_month,
    2017 - year_built AS home_age,
    split_name
FROM @clean_table h
JOIN @parcel_splits s ON s.parcelid::VARCHAR = h.parcel_id
WHERE transactionid NOT IN (SELECT transactionid FROM @range_checks WHERE outside)
