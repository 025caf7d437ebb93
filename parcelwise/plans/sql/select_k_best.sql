WITH fits AS (
    SELECT column_name AS feature, count(value + logerror) AS row_count, corr(value, logerror) ** 2 AS r2
    FROM @fenced_values
    JOIN @sales USING (parcelid)
    GROUP BY ALL
),
scores AS (
    SELECT feature, row_count, CASE WHEN row_count > 2 AND r2 < 1 THEN r2 * (row_count - 2) / (1 - r2) END AS f_score
    FROM fits
)
SELECT *, position <= 5 AND f_score IS NOT NULL AS selected
FROM (SELECT *, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INTEGER AS position FROM scores)
