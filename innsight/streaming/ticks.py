"""Event-time windowed sums of price ticks as streaming queries.

Lines are parsed with built-in expressions, a 500 ms watermark is set on the
tick time, and prices are summed per 10-second window. Three outputs:

- ``update``: each micro-batch emits the windows it changed; a replay-safe
  changelog keeps every emitted row, and the last row of a window is its
  final value.
- ``append``: a window is emitted once, after the watermark passes its end.
- ``complete``: the whole result after every micro-batch; nothing is dropped.

The late-data rule is the one of :mod:`innsight.operators.ticks`: a tick is
late when its window ends at or before the watermark of its micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innsight.functions.sums import exact_sum
from innsight.operators.ticks import DELAY, DROP, WINDOW, parse_ticks
from innsight.schemas import TICK
from innsight.sources.batch_log import BatchLog
from innsight.sources.snapshots import SnapshotSink, read_newest_snapshot
from innsight.streaming.runner import SINGLE_STATEFUL_OPERATOR, session_settings, start


def read_tick_deliveries(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Tick-line files landing in ``folder`` as a stream, oldest file first.

    With as many files per trigger as a delivery has, each delivery is one
    micro-batch. ``arrival`` comes from the file's ``arrival=<n>`` folder.
    """
    return (spark.readStream.schema("line string, arrival int")
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def read_tick_text_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Plain text files of tick lines landing in ``arrival=<n>`` folders, as a stream
    of ``line, arrival``; as many files per trigger as a delivery has make it one micro-batch."""
    return (spark.readStream.schema("value string, arrival int")
            .option("maxFilesPerTrigger", files_per_trigger)
            .text(folder)
            .select(F.col("value").alias("line"), "arrival"))


def windowed(lines: DataFrame, mode: str = DROP, size: str = WINDOW, delay: str = DELAY,
             by: tuple[str, ...] = (), watermark: bool = True) -> DataFrame:
    """Streaming sums per ``by`` columns and window; ``arrival`` is the latest
    delivery that changed the window."""
    ticks = parse_ticks(lines, mode)
    if watermark:
        ticks = ticks.withWatermark("time", delay)
    agg = ticks.groupBy(*by, F.window("time", size).alias("w")).agg(
        exact_sum("value").alias("sum"), F.max("arrival").alias("arrival"))
    return agg.select("arrival", *by, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "sum")


def _stream_settings(state_partitions: int | None) -> dict[str, str]:
    settings = dict(SINGLE_STATEFUL_OPERATOR)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return settings


def start_changelog(spark: SparkSession, lines: DataFrame, checkpoint: str, log_root: str,
                    by: tuple[str, ...] = (), mode: str = DROP, available_now: bool = True,
                    log_partitions: int | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Update-mode windowed sums, each micro-batch's changed windows appended to a changelog.

    The window state has ``state_partitions`` partitions, by default the
    session's shuffle partitions; the first start fixes the number. A few do
    for windows alone, as ticks are summed before they move to the state.
    """
    with session_settings(spark, _stream_settings(state_partitions)):
        writer = (windowed(lines, mode, by=by).writeStream.outputMode("update")
                  .foreachBatch(BatchLog(log_root, log_partitions)))
        return start(writer, checkpoint, available_now=available_now)


def changelog_schema(by: tuple[str, ...] = ()) -> T.StructType:
    fields = [T.StructField("arrival", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c in by]
    fields += [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
               T.StructField("sum", T.DoubleType())]
    return T.StructType(fields)


def read_changelog(spark: SparkSession, log_root: str, by: tuple[str, ...] = (),
                   with_batch_id: bool = False) -> DataFrame:
    """Every emitted row: ``arrival, [by], window_start, window_end, sum`` (and the
    micro-batch that emitted it)."""
    cols = ["arrival", *by, "window_start", "window_end", "sum"] + (["batch_id"] if with_batch_id else [])
    return BatchLog(log_root).read(spark, changelog_schema(by)).select(*cols)


def final_values(changelog: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The last emitted row of each window, in emission order: its final sum.

    Rows per window are at most one per micro-batch that changed it.
    """
    keys = [*by, "window_start"]
    order = "batch_id" if "batch_id" in changelog.columns else "arrival"
    latest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (changelog.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
            .select(*by, "window_start", "window_end", "sum"))


def start_append(spark: SparkSession, lines: DataFrame, checkpoint: str, out: str,
                 mode: str = DROP, available_now: bool = True,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append-mode windowed sums written as Parquet files (exactly once via the file sink log)."""
    with session_settings(spark, _stream_settings(state_partitions)):
        writer = (windowed(lines, mode).drop("arrival").writeStream.outputMode("append")
                  .format("parquet"))
        return start(writer, checkpoint, available_now=available_now, path=out)


def start_complete(spark: SparkSession, lines: DataFrame, checkpoint: str, snapshots: str,
                   mode: str = DROP, available_now: bool = True,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Complete-mode windowed sums saved as one snapshot per micro-batch.

    Complete mode keeps every window in state, so no tick is dropped as late;
    the state holds one small row per window, growing with the length of the
    stream rather than the tick volume.
    """
    with session_settings(spark, _stream_settings(state_partitions)):
        writer = (windowed(lines, mode, watermark=False).drop("arrival").writeStream.outputMode("complete")
                  .foreachBatch(SnapshotSink(snapshots, fmt="parquet")))
        return start(writer, checkpoint, available_now=available_now)


WINDOW_SUMS = T.StructType([T.StructField("window_start", T.TimestampType()),
                            T.StructField("window_end", T.TimestampType()),
                            T.StructField("sum", T.DoubleType())])


def read_complete(spark: SparkSession, snapshots: str) -> DataFrame:
    return read_newest_snapshot(spark, snapshots, WINDOW_SUMS, fmt="parquet")


class LateTickSink:
    """A ``foreachBatch`` function that keeps the ticks which the windowed sums drop as late.

    The watermark of a micro-batch is the newest tick time of all earlier ones
    minus ``delay``. Each micro-batch logs its newest time, so the rule holds
    across restarts, and a replayed one comes to the same result.
    """

    def __init__(self, root: str, size: str = WINDOW, delay: str = DELAY):
        self.times, self.late = BatchLog(f"{root}/times", 1), BatchLog(f"{root}/late")
        self.size, self.delay = size, delay

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        self.times(ticks.agg(F.max("time").alias("newest")), batch_id)
        earlier = self.times.read(spark, NEWEST_TIME).where(F.col("batch_id") < batch_id)
        newest = earlier.agg(F.unix_micros(F.max("newest"))).first()[0]
        watermark = F.timestamp_micros(F.lit(newest).cast("long")) - F.expr(f"INTERVAL {self.delay}")
        window = F.window("time", self.size)
        late = ticks.withColumn("window_start", window.start).withColumn("window_end", window.end).where(F.col("window_end") <= watermark)
        self.late(late.select(*LATE_TICK.fieldNames()), batch_id)


NEWEST_TIME = T.StructType([T.StructField("newest", T.TimestampType())])
LATE_TICK = T.StructType([T.StructField("arrival", T.IntegerType()), *TICK.fields, T.StructField("window_start", T.TimestampType())])


def start_late_ticks(spark: SparkSession, lines: DataFrame, checkpoint: str, root: str, mode: str = DROP,
                     available_now: bool = True) -> StreamingQuery:
    """Late ticks as a stream output of their own, next to the windowed sums that drop them."""
    return start(parse_ticks(lines, mode).writeStream.foreachBatch(LateTickSink(root)), checkpoint, available_now=available_now)


def read_late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every late tick: ``arrival, time, symbol, value, window_start``."""
    return LateTickSink(root).late.read(spark, LATE_TICK).drop("batch_id")
