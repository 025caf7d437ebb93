SELECT
    transactionid,
    monthname(transactiondate) AS transaction_month,
    coalesce(quarter(transactiondate) = 1, false) AS q1_transaction,
    coalesce(quarter(transactiondate) = 2, false) AS q2_transaction,
    coalesce(quarter(transactiondate) = 3, false) AS q3_transaction,
    coalesce(quarter(transactiondate) = 4, false) AS q4_transaction
FROM @sales
