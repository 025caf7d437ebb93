SELECT transactionid, parcelid, logerror, transactiondate
FROM @sold_parcels
JOIN propertylandusetype USING (propertylandusetypeid)
WHERE propertylandusedesc = 'Single Family Residential' AND year(transactiondate) <= 2017
    AND latitude + longitude IS NOT NULL
