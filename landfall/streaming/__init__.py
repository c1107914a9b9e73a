"""Structured Streaming forms of the loaders.

Every stream hands its micro-batches to a function that lands their rows under a new batch
id and then logs what it landed; readers use logged rows only. So a micro-batch that is replayed
after a failure, a second stream and a stream with a new checkpoint all add to the same tables
without losing or doubling anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(rows: DataFrame, apply: Callable[[DataFrame], None], checkpoint: str, output_mode: str = "append",
                 every: str | None = "10 seconds") -> StreamingQuery:
    """Start a query that calls ``apply`` with each micro-batch of ``rows``, and return it.

    It looks for new input after every interval ``every`` and runs until it is stopped. With
    ``every`` None it ends by itself once it has taken in all that has arrived. Started again with
    the same ``checkpoint`` it goes on where it was.
    """
    writer = rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: apply(batch))
    return (writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)).start()
