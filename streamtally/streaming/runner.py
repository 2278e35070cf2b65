"""Starting and waiting for streaming queries.

Every query runs on a checkpoint location that the caller names and keeps: a
restart with the same location resumes from the last committed batch, and a
batch that was started but not committed is replayed with the same id and the
same input. Replays are only harmless when the sink is idempotent per batch id,
which all sinks of this package are.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TIMEOUT_S = 3600


def run_available_now(writer: DataStreamWriter, checkpoint: str, timeout_s: int = DEFAULT_TIMEOUT_S) -> StreamingQuery:
    """Process everything available now in as many batches as the source's limits
    allow, then stop. Raises if the query fails or does not finish in time."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def start_continuous(
    writer: DataStreamWriter, checkpoint: str, every: str = "2 seconds"
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``every`` until stopped."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
