-- One row per sale in the extract and column, saying whether it holds a value.
SELECT transactionid, column_name, filled
FROM (SELECT transactionid, COLUMNS(* EXCLUDE (transactionid)) IS NOT NULL FROM @latest_snapshot)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (transactionid))))
