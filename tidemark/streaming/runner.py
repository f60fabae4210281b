"""Running a streaming query over everything available, then stopping."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and run until the available input is processed.

    With ``trigger`` (a processing-time interval such as ``"3 seconds"``) the
    query fires on that clock and is stopped once all available input has
    been processed; without it, it runs an available-now trigger.  A failed
    query raises its error.  Restarting with the same checkpoint resumes
    after the last committed micro-batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        q = writer.trigger(processingTime=trigger).start()
        q.processAllAvailable()
        q.stop()
    else:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err
    return q
