WITH latest_of_first_load AS (
    SELECT transactionid
    FROM @sales
    WHERE 2 * transactionid::HUGEINT <= (SELECT min(transactionid)::HUGEINT + max(transactionid) FROM predictions_2017)
    QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)
),
marked AS (
    SELECT
        *,
        transactionid IN (SELECT transactionid FROM latest_of_first_load) AS was_stored,
        transactionid IN (SELECT transactionid FROM @latest_per_key) AS is_stored
    FROM @filter_predicates
)
SELECT
    transactionid,
    parcelid,
    transactiondate,
    logerror,
    CASE WHEN NOT was_stored THEN 'inserted' WHEN NOT is_stored THEN 'deleted' ELSE 'kept' END AS change_type
FROM marked
WHERE was_stored OR is_stored
