WITH homes AS (
    SELECT b.*, bathroom_count, bedroom_count, county_by_fips
    FROM @bin_homes b
    JOIN @prepare_homes USING (transactionid)
),
cells AS (
    SELECT transactionid, split_name, 1 AS place, NULL::DOUBLE AS amount, transaction_month AS label FROM homes
    UNION ALL SELECT transactionid, split_name, 2, NULL, home_age_binned FROM homes
    UNION ALL SELECT transactionid, split_name, 3, bathroom_count, NULL FROM homes
    UNION ALL SELECT transactionid, split_name, 4, bedroom_count, NULL FROM homes
    UNION ALL SELECT transactionid, split_name, 5, NULL, county_by_fips FROM homes
    UNION ALL SELECT transactionid, split_name, 6, NULL, living_sqfeet_binned FROM homes
    UNION ALL SELECT transactionid, split_name, 7, transaction_quarter, NULL FROM homes
),
levels AS (
    SELECT DISTINCT place, amount, label
    FROM cells
    WHERE split_name = 'train' AND (amount IS NOT NULL OR label IS NOT NULL)
),
flags AS (
    SELECT transactionid, split_name, l.*, coalesce(c.amount = l.amount, c.label = l.label, false)::INTEGER AS flag
    FROM cells c
    JOIN levels l ON l.place = c.place
)
SELECT
    transactionid,
    split_name,
    string_agg(flag::VARCHAR, '' ORDER BY place, amount, label) AS indicator_bits,
    sum(flag)::INTEGER AS true_count
FROM flags
GROUP BY ALL
