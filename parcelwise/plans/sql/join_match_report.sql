WITH uses AS (
    SELECT 'properties_2017' AS target_table, parcelid AS id FROM predictions_2017
    UNION ALL SELECT 'airconditioningtype', airconditioningtypeid FROM properties_2017
    UNION ALL SELECT 'architecturalstyletype', architecturalstyletypeid FROM properties_2017
    UNION ALL SELECT 'buildingclasstype', buildingclasstypeid FROM properties_2017
    UNION ALL SELECT 'heatingorsystemtype', heatingorsystemtypeid FROM properties_2017
    UNION ALL SELECT 'propertylandusetype', propertylandusetypeid FROM properties_2017
    UNION ALL SELECT 'storytype', storytypeid FROM properties_2017
    UNION ALL SELECT 'typeconstructiontype', typeconstructiontypeid FROM properties_2017
),
targets AS (
    SELECT 'properties_2017' AS target_table, parcelid AS id FROM properties_2017
    UNION ALL SELECT 'airconditioningtype', airconditioningtypeid FROM airconditioningtype
    UNION ALL SELECT 'architecturalstyletype', architecturalstyletypeid FROM architecturalstyletype
    UNION ALL SELECT 'buildingclasstype', buildingclasstypeid FROM buildingclasstype
    UNION ALL SELECT 'heatingorsystemtype', heatingorsystemtypeid FROM heatingorsystemtype
    UNION ALL SELECT 'propertylandusetype', propertylandusetypeid FROM propertylandusetype
    UNION ALL SELECT 'storytype', storytypeid FROM storytype
    UNION ALL SELECT 'typeconstructiontype', typeconstructiontypeid FROM typeconstructiontype
)
SELECT
    coalesce(u.target_table, t.target_table) AS target_table,
    count(u.target_table) AS row_count,
    count(u.target_table) - count(u.id) AS null_rows,
    count(*) FILTER (u.id = t.id) AS matched_rows,
    count(u.id) FILTER (t.id IS NULL) AS unmatched_rows,
    count(DISTINCT u.id) FILTER (t.id IS NULL) AS unmatched_keys,
    count(t.id) FILTER (u.id IS NULL) AS unused_keys
FROM uses u
FULL JOIN targets t ON u.target_table = t.target_table AND u.id = t.id
GROUP BY 1
