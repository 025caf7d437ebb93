SELECT * FROM @sold_parcels
