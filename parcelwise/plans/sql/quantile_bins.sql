WITH areas AS (SELECT parcelid, calculatedfinishedsquarefeet AS area FROM @parcels)
SELECT
    parcelid,
    area AS living_sq_feet,
    1 + (area > edges[2])::INTEGER + (area > edges[3])::INTEGER + (area > edges[4])::INTEGER AS size_band,
    edges[size_band] AS lower_edge,
    edges[size_band + 1] AS upper_edge
FROM (SELECT *, (SELECT quantile_cont(area, [0, 0.25, 0.5, 0.75, 1]) FROM areas) AS edges FROM areas)
