SELECT transactionid, parcelid, transactiondate, logerror, taxvaluedollarcnt FROM @latest_snapshot
