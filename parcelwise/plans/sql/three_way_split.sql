SELECT transactionid, parcelid, split_name FROM predictions_2017 LEFT JOIN @parcel_splits USING (parcelid)
