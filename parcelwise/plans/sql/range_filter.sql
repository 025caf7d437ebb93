SELECT
    transactionid, home_value, logerror, bedroom_count, bathroom_count, living_sq_feet, property_sq_feet, year_built,
    2017 - year_built AS home_age
FROM @select_rename
WHERE transactionid NOT IN (SELECT transactionid FROM @range_checks WHERE outside)
