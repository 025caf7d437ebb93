SELECT * EXCLUDE (transactiondate), monthname(transactiondate) AS transaction_month FROM @sales
