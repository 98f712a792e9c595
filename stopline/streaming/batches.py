"""Shared helpers for streaming jobs: triggers, checkpointing and micro-batch handling."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stopline.sources.sinks import has_version, get_latest_version, write_version
from stopline.sources.storage import Location, cached

BatchHandler = Callable[[DataFrame, int], object]


def checkpointed_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Return a stream writer that resumes from its checkpoint.

    If ``every`` is a trigger interval such as ``"5 seconds"``, the query runs until stopped. If it is None, the
    query processes the available data and terminates.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return stream.writeStream.option("checkpointLocation", str(checkpoint)).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes micro-batches to ``handler``. An error fails the batch, which replays on restart."""
    return (
        checkpointed_writer(stream, checkpoint, every)
        .outputMode(mode)
        .foreachBatch(handler)
        .start()
    )


def publish_each_batch(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None,
    mode: str = "append",
    make: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df,
    then: Callable[[], object] = lambda: None,
    persist: bool = False,
) -> StreamingQuery:
    """Start a query that publishes each micro-batch, transformed by ``make``, as a numbered version of ``target``.

    ``then`` is called after each write. Set ``persist`` if ``make`` evaluates an expensive batch several times.
    """
    spark = stream.sparkSession
    if (
        not Location(spark, f"{checkpoint}/offsets").exists()
        and get_latest_version(spark, target) >= 0
    ):
        raise FileExistsError(
            f"{target} holds the batches of another checkpoint than {checkpoint}"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_version(spark, target, batch_id):
            # A replayed batch is not rewritten, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with cached(batch_df) if persist else nullcontext():
                write_version(make(batch_df, batch_id), target, batch_id)
            then()

    return start_foreach_batch(stream, publish_batch, checkpoint, every, mode)
