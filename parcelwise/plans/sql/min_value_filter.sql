SELECT parcelid, calculatedfinishedsquarefeet FROM @parcels WHERE calculatedfinishedsquarefeet >= 50
