"""The streaming star load: sales topic -> typed records -> star tables.

One ``foreachBatch`` sink runs the whole batch (rejects, five dimensions,
then facts) against a :class:`~starloom.streaming.star_store.StarStore`.  The
checkpoint records committed offsets, so a restarted query resumes after the
last committed batch, and a batch interrupted half-way is replayed under the
same id and rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.streaming.star_store import StarStore


COMPACT_EVERY = 20  # batches; a batch then reads one snapshot and at most so many small folders


def start_star_stream(spark: SparkSession, messages: DataFrame, root: str,
                      initial: dict[str, DataFrame] | None = None,
                      checkpoint: str | None = None, available_now: bool = True,
                      processing_time: str | None = None, store: StarStore | None = None,
                      before_batch: Callable[[DataFrame, int], DataFrame] | None = None,
                      after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the star load over a streaming DataFrame of messages.

    These have the columns ``msg_offset`` and ``value``, or those that a ``store`` of one's own
    asks for.  ``before_batch`` chooses what the star gets of a batch.  ``after_batch`` is called with the number of every batch that the star has taken in,
    and again when a batch is replayed.
    """
    store = store or StarStore(spark, root, compact_every=COMPACT_EVERY)
    store.initialize(initial or {})

    def take_in(batch: DataFrame, batch_id: int) -> None:
        store.process_messages(before_batch(batch, batch_id) if before_batch else batch, batch_id)
        if after_batch:
            after_batch(batch_id)

    writer = (messages.writeStream.foreachBatch(take_in)
              .option("checkpointLocation", checkpoint or f"{store.root}/_checkpoint"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
