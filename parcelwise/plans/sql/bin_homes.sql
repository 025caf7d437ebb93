SELECT
    transactionid,
    split_name,
    transaction_month,
    logerror,
    era AS home_age_binned,
    CASE
        WHEN living_sq_feet > 3855 THEN NULL
        WHEN living_sq_feet > 2037 THEN '2037-3855'
        WHEN living_sq_feet > 1566 THEN '1566-2037'
        WHEN living_sq_feet > 1241 THEN '1241-1566'
        WHEN living_sq_feet >= 360 THEN '360-1241'
    END AS living_sqfeet_binned,
    quarter(strptime(transaction_month, '%B'))::INTEGER AS transaction_quarter,
    transaction_quarter = 1 AS q1_transaction,
    transaction_quarter = 2 AS q2_transaction,
    transaction_quarter = 3 AS q3_transaction
FROM @prepare_homes h
JOIN @labelled_bins e ON e.parcelid::VARCHAR = h.parcel_id
