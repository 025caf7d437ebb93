SELECT parcelid, count(*) AS sale_count, row_number() OVER (ORDER BY count(*) DESC, parcelid) AS position
FROM predictions_2017
WHERE parcelid IS NOT NULL
GROUP BY parcelid
