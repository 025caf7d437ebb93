SELECT * EXCLUDE (landtaxvaluedollarcnt, structuretaxvaluedollarcnt, taxamount) FROM @parcels
