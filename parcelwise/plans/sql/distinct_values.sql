SELECT
    row_number() OVER (ORDER BY propertyzoningdesc NULLS LAST) AS position,
    propertyzoningdesc AS value,
    count(*) AS row_count
FROM properties_2017
GROUP BY propertyzoningdesc
