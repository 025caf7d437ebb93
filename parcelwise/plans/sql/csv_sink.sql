SELECT * REPLACE (
    nullif(propertycountylandusecode, '') AS propertycountylandusecode,
    nullif(propertyzoningdesc, '') AS propertyzoningdesc
)
FROM @parcels
