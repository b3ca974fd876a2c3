"""Run a streaming query so that each micro-batch updates the target tables exactly once."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costward.storage import Storage
from costward.workspace import releasing_intermediates


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, change_id)`` for each micro-batch.

    Without an ``interval`` such as "1 minute", the query processes all available data and stops.
    On restart, Spark replays the unfinished batch with the same change ID, which tables use to
    skip batches they have already applied. IDs include a stream ID stored in ``checkpoint_dir``,
    because every stream numbers its batches from zero. Intermediate results are cleaned up after
    each batch.
    """
    storage = Storage(stream_df.sparkSession, checkpoint_dir)
    stream_id = storage.remember(f"{checkpoint_dir}/stream_name", uuid.uuid4().hex)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_intermediates():
            batch_handler(batch_df, f"{stream_id}-{batch_id:09d}")

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint_dir}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
