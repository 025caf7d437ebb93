-- Every sale of a parcel on the roll.
SELECT parcelid, s.* EXCLUDE (parcelid), p.* EXCLUDE (parcelid)
FROM @sales s
JOIN @parcels p USING (parcelid)
