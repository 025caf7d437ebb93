SELECT
    parcelid,
    CASE
        WHEN taxvaluedollarcnt > 0 AND lastsaleprice > 0 THEN ln(taxvaluedollarcnt) - ln(lastsaleprice)
    END AS log_error
FROM @parcels
