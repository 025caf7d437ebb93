SELECT
    transactionid,
    parcelid,
    transactiondate AS transaction_date,
    logerror,
    count(*) OVER (PARTITION BY parcelid) AS sale_count
FROM @sales
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
QUALIFY rank() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC) = 1
