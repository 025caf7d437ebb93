-- One row per parcel and column, saying whether it holds a value.
SELECT row_id AS parcelid, column_name, filled
FROM (SELECT parcelid AS row_id, COLUMNS(*) IS NOT NULL FROM @parcels)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
