"""Run streaming queries with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `process_batch` on every available micro-batch, then stop.

    Progress is checkpointed in `output_dir`, so the next run reads only new files. A failed batch
    is replayed with the same id and rows, so `process_batch` must be idempotent.
    """
    (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/stream_progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
