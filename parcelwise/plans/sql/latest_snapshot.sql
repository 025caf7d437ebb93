SELECT s.transactionid, p.*, s.logerror, s.transactiondate, d.* EXCLUDE (parcelid)
FROM @filter_predicates s
JOIN @parcels p ON p.parcelid = s.parcelid
JOIN @lookup_enrich d ON d.parcelid = s.parcelid
WHERE s.transactionid IN (SELECT transactionid FROM @latest_per_key)
