SELECT parcelid, 2017 - yearbuilt AS home_age FROM @parcels
