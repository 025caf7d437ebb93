"""Model error tracking over a stream of logged scores that may contain duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelwise.operators.columns import select_columns
from parcelwise.operators.evaluation import compute_residuals
from parcelwise.operators.sampling import SPLIT_COLUMN
from parcelwise.sources.versions import VersionedTable
from parcelwise.streaming.control import start
from parcelwise.streaming.totals import add_to_totals

# Duplicates can arrive at any time, so deduplication state never expires. Keep it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each new score's contribution to its model's running totals, and the metrics derived from those totals.
_ADDITIVE_MEASURES = (
    "IF(residual IS NULL, 0, 1) AS score_count",
    "residual AS residual_sum",
    "residual * residual AS square_sum",
)
_DERIVED_METRICS = {
    "mean_residual": "try_divide(residual_sum, score_count)",
    "rmse": "sqrt(try_divide(square_sum, score_count))",
}


def track_model_errors(
    scores: DataFrame,
    actual_column: str,
    models: Sequence[str],
    totals: VersionedTable,
    checkpoint_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
    id_column: str = "score_id",
) -> StreamingQuery:
    """Maintain each model's count, mean residual and RMSE per split in ``totals``, deduplicating on ``id_column``.

    Seen ids are kept in ``state_partitions`` state stores, by default one per shuffle partition. That number cannot
    change once the checkpoint exists, so choose it for the log's eventual size.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Streaming dropDuplicates has no map-side combine, so a heavily duplicated score would skew its shuffle.
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments = compute_residuals(
            batch_df, actual_column, models, [SPLIT_COLUMN]
        ).selectExpr("model", SPLIT_COLUMN, *_ADDITIVE_MEASURES)
        add_to_totals(
            totals, batch_id, increments, ["model", SPLIT_COLUMN], _DERIVED_METRICS
        )

    valid_scores = select_columns(
        scores.where(f"{SPLIT_COLUMN} IS NOT NULL"),
        [id_column, SPLIT_COLUMN, actual_column, *models],
    )
    writer = (
        valid_scores.mapInArrow(deduplicate_batches, valid_scores.schema)
        .dropDuplicates([id_column])
        .writeStream.foreachBatch(update_totals)
    )
    settings = _ROCKSDB_STATE_SETTINGS | (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    return start(scores.sparkSession, writer, checkpoint_dir, interval, settings)
