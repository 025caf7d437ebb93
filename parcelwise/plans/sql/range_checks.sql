-- One row per sale and trimmed measure, saying whether the value is outside the measure's fixed range.
WITH ranges (column_name, low, high) AS (
    VALUES
        ('home_value', -443469.5, 1256382.5),
        ('logerror', -0.12, 0.14),
        ('bedroom_count', 1, 5.5),
        ('bathroom_count', 0.5, 4.5),
        ('living_sq_feet', -289, 3863),
        ('property_sq_feet', 775, 13591),
        ('year_built', 1906, 2022),
        ('home_age', 1, 110.5)
),
long AS (
    SELECT transactionid, column_name, value
    FROM (SELECT *, 2017 - year_built AS home_age FROM @select_rename)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        home_value, logerror, bedroom_count, bathroom_count, living_sq_feet, property_sq_feet, year_built, home_age
    ))
)
SELECT long.*, coalesce(value NOT BETWEEN low::DOUBLE AND high::DOUBLE, false) AS outside
FROM long
JOIN ranges USING (column_name)
