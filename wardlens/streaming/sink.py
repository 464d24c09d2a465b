"""Writes a stream to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlens.sources.scratch import materialize, short_lived_tables
from wardlens.sources.store import Release, Store


def run_incremental_stream(
    store: Store,
    stream_name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Release, DataFrame], None],
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    """Process the files that have arrived since the last run, one release per micro-batch.

    Spark replays interrupted batches on restart. To keep writes idempotent, the batch ID is
    committed to ``notes[stream_name]`` in the same release as the batch's output, and batches that
    were already committed are skipped. The checkpoint is kept in the store's folder, since neither
    is usable without the other. Use ``prepare`` for steps that should only run if there is new data.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = prepare(batch_df)
        with short_lived_tables(store.spark):
            # Compute the batch once for all target tables. Stream state only advances if the batch
            # is computed, so this must run even for a skipped batch. Reading it back in the
            # caller's session also enables adaptive query execution.
            materialized_df = materialize(prepared_df, reader=store.spark)
            if batch_id > store.latest().notes.get(stream_name, -1):
                with store.release() as release:
                    release.notes[stream_name] = batch_id
                    apply_batch(release, materialized_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    checkpoint_path = f"{store.uri}/_checkpoints/{stream_name}"
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
