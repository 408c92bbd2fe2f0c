"""Starting streaming queries and running them to the end of the available input.

Every query keeps its offsets and state in a checkpoint folder, so a stopped
or failed run resumes where it left off and counts nothing twice. Finite runs
use the ``availableNow`` trigger: all input present at start, in micro-batches
bounded by the source's per-trigger limit, then stop.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Late rows are judged against the watermark of the current micro-batch rather
# than the previous one; this holds while a query has one stateful operator.
SINGLE_STATEFUL_OPERATOR = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# State kept in RocksDB on local disk instead of executor memory, for
# aggregates with many groups (per-hotel profiles, cells times days). The
# provider is fixed at a query's first start and kept in its checkpoint.
ROCKSDB_STATE = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply ``settings`` for the block and restore the caller's values after.

    A streaming query copies the session settings when it starts, so settings
    applied around ``start()`` hold for the whole run.
    """
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
          available_now: bool = True, path: str | None = None,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``available_now`` runs it over the input present now and stops; otherwise it
    runs until stopped, every ``processing_time`` when given.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start(path) if path else w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query has processed its input and stopped; raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query
