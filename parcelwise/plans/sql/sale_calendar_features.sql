SELECT
    transactionid,
    s.transactiondate AS transaction_date,
    CASE
        WHEN coalesce(raw.transactiondate, '') = '' THEN 'missing'
        WHEN s.transactiondate IS NULL THEN 'unreadable'
        ELSE 'ok'
    END AS date_status,
    transaction_month,
    q1_transaction,
    q2_transaction,
    q3_transaction
FROM predictions_2017 raw
JOIN @sales s USING (transactionid)
JOIN @quarter_flags USING (transactionid)
