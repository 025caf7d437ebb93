"""A persisted snapshot of the extract, kept up to date by incremental loads of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelwise.operators.columns import select_columns
from parcelwise.operators.joins import get_broadcast_keys, get_latest_rows
from parcelwise.sources.versions import VersionedTable
from parcelwise.study.settings import LAST_DAY, PARCEL_ID, SALE_DATE, SALE_ID

# Compact once the pending loads reach this fraction of the base table's size, or this count.
COMPACTION_THRESHOLD = 0.2
MAX_PENDING_LOADS = 64

_TOMBSTONE_COLUMN = "retired"

# Distinguishes the duplicate rows of a sale that was loaded more than once.
_PHYSICAL_ROW_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.row_index) AS _copy"


class SnapshotTable:
    """A merge-on-read table of each parcel's latest sales. Later sales replace earlier ones; same-day ties are kept.

    A sale after the cutoff date acts as a tombstone for its parcel. Tombstones are kept in a separate partition,
    so that a late-arriving earlier sale cannot restore the parcel.

    The merge is order-independent and idempotent, so a load that is small relative to the table only needs to be
    appended: ``read`` merges it immediately, and the compaction that deletes superseded rows is deferred until
    it is worth the cost. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compaction_threshold: float = COMPACTION_THRESHOLD,
    ):
        self._base = VersionedTable(spark, f"{path}/base")
        self._loads = VersionedTable(spark, f"{path}/loads")
        self._rewrite_share = compaction_threshold

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self._merged().where(f"NOT {_TOMBSTONE_COLUMN}").drop(_TOMBSTONE_COLUMN)

    def upsert(self, sales: DataFrame) -> None:
        """Atomically upsert sales. They must have a sale date and already match the table's schema."""
        self._loads.write(
            sales, number=max([self._last_applied(), *self._waiting()]) + 1
        )
        base_version = self._base.latest()
        pending = self._waiting()
        base_bytes = (
            self._base.folder.stored_bytes(base_version.name) if base_version else 0
        )
        pending_bytes = sum(map(self._loads.folder.stored_bytes, pending.values()))
        if (
            pending_bytes >= self._rewrite_share * base_bytes
            or len(pending) >= MAX_PENDING_LOADS
        ):
            self.rewrite()

    def rewrite(self) -> None:
        """Compact the pending loads into the base table, deleting superseded rows."""
        pending = self._waiting()
        if pending:
            self._base.write(self._merged(), [_TOMBSTONE_COLUMN], number=max(pending))
            self._base.discard_superseded()
            self._loads.discard_superseded(keep=len(pending))

    def _merged(self) -> DataFrame:
        """Merge the base table and pending loads. If their keys can be broadcast, unaffected rows skip the shuffle."""
        pending = self._waiting()
        if not pending:
            return self._base.read()
        loads = self._loads.read(*pending.values()).selectExpr(
            "*", _PHYSICAL_ROW_ID_EXPR
        )
        if not self._base.latest():
            return _deduplicate_latest_sales(loads)
        base_df = self._base.read()
        updated_keys = get_broadcast_keys(loads, PARCEL_ID)
        existing_df = base_df.selectExpr("*", _PHYSICAL_ROW_ID_EXPR).drop(
            _TOMBSTONE_COLUMN
        )
        if updated_keys is None:
            return _deduplicate_latest_sales(loads.unionByName(existing_df))
        merged_df = _deduplicate_latest_sales(
            loads.unionByName(existing_df.join(updated_keys, PARCEL_ID, "left_semi"))
        )
        return merged_df.unionByName(base_df.join(updated_keys, PARCEL_ID, "left_anti"))

    def _last_applied(self) -> int:
        """Return the number of the last compacted load, which is also the base table's version number."""
        base_version = self._base.latest()
        return base_version.number if base_version else 0

    def _waiting(self) -> dict[int, str]:
        return dict(self._loads.newer_than(self._last_applied()))


def _deduplicate_latest_sales(df: DataFrame) -> DataFrame:
    """Return each parcel's latest sales, deduplicated by sale ID. Rows are selected using only the key columns."""
    latest_df = get_latest_rows(
        df.select(SALE_ID, PARCEL_ID, SALE_DATE, "_copy"), PARCEL_ID, SALE_DATE, SALE_ID
    )
    deduplicated_keys = latest_df.groupBy(SALE_ID).agg(F.max("_copy").alias("_copy"))
    deduplicated_df = select_columns(
        df.join(deduplicated_keys, [SALE_ID, "_copy"], "left_semi"),
        df.drop("_copy").columns,
    )
    return deduplicated_df.withColumn(_TOMBSTONE_COLUMN, col(SALE_DATE) > LAST_DAY)
