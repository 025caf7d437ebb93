SELECT
    era,
    style,
    count(*) AS parcel_count,
    avg(value) AS mean_value,
    median(value) AS median_value,
    median(value) / nullif(era_median, 0) AS ratio_to_era
FROM (
    SELECT
        era,
        coalesce(architecturalstyledesc, 'Unknown') AS style,
        taxvaluedollarcnt AS value,
        median(taxvaluedollarcnt) OVER (PARTITION BY era) AS era_median
    FROM @parcels
    JOIN @labelled_bins USING (parcelid)
    LEFT JOIN architecturalstyletype USING (architecturalstyletypeid)
    WHERE era IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
)
GROUP BY era, style, era_median
