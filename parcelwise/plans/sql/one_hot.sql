WITH ranked AS (
    SELECT
        parcelid,
        CASE WHEN fips IS NOT NULL THEN dense_rank() OVER (ORDER BY fips NULLS LAST) END AS county,
        CASE WHEN code IS NOT NULL THEN dense_rank() OVER (ORDER BY code NULLS LAST) END AS zoning,
        CASE WHEN regionidzip IS NOT NULL THEN dense_rank() OVER (ORDER BY regionidzip NULLS LAST) END AS zip,
        count(DISTINCT fips) OVER () AS counties,
        count(DISTINCT code) OVER () AS codes,
        count(DISTINCT regionidzip) OVER () AS zips
    FROM (SELECT parcelid, fips, propertycountylandusecode AS code, regionidzip FROM @parcels)
)
SELECT
    parcelid,
    (county - 1)::INTEGER AS county_index,
    (counties + zoning - 1)::INTEGER AS zoning_index,
    (counties + codes + zip - 1)::INTEGER AS zip_index,
    (counties + codes + zips)::INTEGER AS indicator_count
FROM ranked
