"""Exactly-once commits of streaming micro-batches to a table store."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from ratebook.storage.files import StoragePath
from ratebook.storage.store import Change, TableStore


class ForeignRowsError(RuntimeError):
    """The target contains rows from another job that the stream cannot deduplicate against."""


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    build_changes: Callable[[DataFrame], Change],
    interval: str | None = None,
    allowed_writers: Collection[str] = (),
) -> None:
    """Commit `build_changes(batch_df)` for every micro-batch.

    Runs until all available data is processed or, if `interval` is set, until the query is stopped.

    Spark replays the last batch if a run stops between the store commit and the checkpoint update.
    The store records the batch ID atomically with the data, so such a replay is skipped.

    Checkpoints and batch IDs are scoped to the stream's `name` and do not track other jobs' writes.
    A store with rows from other writers is therefore rejected unless they are in `allowed_writers`,
    in which case `build_changes` must deduplicate against their rows.
    """
    foreign_writers = store.writers - {name, *allowed_writers}
    if foreign_writers:
        raise ForeignRowsError(
            f"{store.root} holds rows written by {', '.join(sorted(foreign_writers))}, which {name} might"
            " add a second time; give it a target of its own"
        )
    checkpoint = f"{store.root}/_stream/{name}"
    if (
        store.last_batch(name) is not None
        and not StoragePath(store.spark, checkpoint).exists()
    ):
        # Reprocessing from the first file would duplicate rows already in the store.
        raise FileNotFoundError(
            f"{store.root} holds data but no checkpoint to resume from"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.last_batch(name) is None or batch_id > store.last_batch(name):
            store.commit(build_changes(batch_df), name, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
