SELECT * EXCLUDE (
    airconditioningtypeid, architecturalstyletypeid, buildingclasstypeid, heatingorsystemtypeid,
    propertylandusetypeid, storytypeid, typeconstructiontypeid, propertycountylandusecode, propertyzoningdesc
)
FROM @parcels
