"""Stay-profile streams: enriched bookings, the historical baseline, seeded
current-year bookings and the merged profile.

File folders written by one stage are read as streams by the next; static
sides of stream-static joins (hotel weather, the newest baseline snapshot)
are read once when the query starts. Aggregates run in complete mode and are
saved as one snapshot per micro-batch; appends go through the file sink,
whose log makes them exactly once across restarts.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innsight.operators.bookings import narrow
from innsight.operators.stays import (COUNT_COLS, counts_by_booking_window, merge_aggs, merged_from_aggregate, profile_aggs,
                                      seeded_bookings, with_stay, with_top_class)
from innsight.functions.dates import parse_day
from innsight.operators.weather import enriched_bookings
from innsight.schemas import (CLEAN_BOOKING, ENRICHED_BOOKING, MERGED_PROFILE, SEEDED_BOOKING,
                              STAY_BASELINE)
from innsight.sources.batch_log import BatchLog
from innsight.sources.files import AVRO
from innsight.sources.snapshots import SnapshotSink, read_newest_snapshot
from innsight.streaming.runner import start

ARRIVAL_WINDOW = T.StructType([T.StructField("hotel_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
                               T.StructField("window_end", T.TimestampType()),
                               *(T.StructField(c, T.LongType()) for c in ("durationSum", *COUNT_COLS))])
BOOKING_WINDOW = T.StructType([T.StructField("hotel_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
                               T.StructField("window_end", T.TimestampType()),
                               *(T.StructField(c, T.LongType()) for c in COUNT_COLS)])


def read_avro_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None,
                     bytes_per_trigger: int | None = None) -> DataFrame:
    """Avro files landing in ``path`` as a stream with a declared schema.

    A micro-batch takes up to ``bytes_per_trigger`` bytes or
    ``files_per_trigger`` files, and all new files if neither is given.
    """
    reader = spark.readStream.schema(schema).format(AVRO)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.load(path)


def clean_bookings_stream(spark: SparkSession, clean_folder: str, year: int | None = None,
                          files_per_trigger: int | None = None,
                          bytes_per_trigger: int | None = None) -> DataFrame:
    """The clean-bookings folder as a stream; with ``year``, only that year's rows.

    The year is a partition column, so the filter prunes each micro-batch to the
    files under ``date_year=<year>``; other years' files are listed, never read.
    """
    df = read_avro_stream(spark, clean_folder, CLEAN_BOOKING, files_per_trigger, bytes_per_trigger)
    if year is None:
        return df
    return df.where(F.col("date_year") == F.lit(int(year)))


def start_enriched(spark: SparkSession, clean: DataFrame, hotel_wx: DataFrame, checkpoint: str, out: str,
                   available_now: bool = True) -> StreamingQuery:
    """Clean bookings streamed and joined to static hotel weather, appended as Avro."""
    writer = enriched_bookings(narrow(clean), hotel_wx).writeStream.outputMode("append").format(AVRO)
    return start(writer, checkpoint, available_now=available_now, path=out)


LEAD = "7 days"


def start_enriched_live(spark: SparkSession, clean: DataFrame, hotel_wx: DataFrame, checkpoint: str, out: str,
                        lead: str = LEAD, available_now: bool = True) -> StreamingQuery:
    """Clean bookings and hotel weather joined while both stream in, appended as Avro.

    Both arrive by day (check-in and weather day), neither more than ``lead``
    ahead of the other. A row waits for partners of its day until both streams
    are ``lead`` past it, then leaves the state; later ones are dropped. Rows
    without a readable day are left out.
    """
    bookings = narrow(clean).withColumn("stay_day", parse_day("srch_ci").cast("timestamp")).where("stay_day IS NOT NULL")
    weather = hotel_wx.withColumn("weather_day", parse_day("weatherDate").cast("timestamp")).where("weather_day IS NOT NULL")
    joined = bookings.withWatermark("stay_day", lead).join(
        weather.withWatermark("weather_day", lead),
        (F.col("hotel_id") == F.col("idPk")) & (F.col("stay_day") == F.col("weather_day")))
    writer = joined.select(*ENRICHED_BOOKING.fieldNames()).writeStream.outputMode("append").format(AVRO)
    return start(writer, checkpoint, available_now=available_now, path=out)


def _baseline_rows(agg: DataFrame) -> DataFrame:
    out = with_top_class(agg, COUNT_COLS, "most_popular_stay_cnt", "most_popular_stay_type")
    return out.select(*[f.name for f in STAY_BASELINE.fields])


def start_baseline(spark: SparkSession, enriched: DataFrame, checkpoint: str, snapshots: str,
                   available_now: bool = True, keep: int | None = None) -> StreamingQuery:
    """The stay baseline over a stream of enriched bookings, one snapshot per micro-batch.

    The state holds one row per hotel. The newest ``keep`` snapshots stay (None: all).
    """
    agg = (with_stay(enriched.where(F.col("hotel_id").isNotNull()))
           .groupBy(F.col("hotel_id").alias("group_hotel_id")).agg(*profile_aggs()))
    writer = agg.writeStream.outputMode("complete").foreachBatch(
        SnapshotSink(snapshots, fmt=AVRO, prepare=_baseline_rows, keep=keep))
    return start(writer, checkpoint, available_now=available_now)


def read_baseline(spark: SparkSession, snapshots: str) -> DataFrame:
    return read_newest_snapshot(spark, snapshots, STAY_BASELINE)


def start_seeded(spark: SparkSession, current: DataFrame, baseline: DataFrame, checkpoint: str, out: str,
                 available_now: bool = True, salts: int = 1) -> StreamingQuery:
    """Current-year bookings streamed and joined to the static baseline, appended as Avro.

    With ``salts``, the baseline is salted alike, and a busy hotel's bookings are dealt over that many keys.
    """
    writer = seeded_bookings(narrow(current), baseline, salts).writeStream.outputMode("append").format(AVRO)
    return start(writer, checkpoint, available_now=available_now, path=out)


def start_merged(spark: SparkSession, seeded: DataFrame, checkpoint: str, snapshots: str,
                 available_now: bool = True, keep: int | None = None) -> StreamingQuery:
    """The merged profile over a stream of seeded bookings, one snapshot per micro-batch.

    Baseline counts are equal on every row of a hotel and are taken once
    (``max``); current counts and children grow with each file. The newest
    ``keep`` snapshots stay (None: all).
    """
    agg = with_stay(seeded).groupBy("hotel_id").agg(*merge_aggs())
    writer = agg.writeStream.outputMode("complete").foreachBatch(
        SnapshotSink(snapshots, fmt=AVRO, prepare=merged_from_aggregate, keep=keep))
    return start(writer, checkpoint, available_now=available_now)


def read_merged(spark: SparkSession, snapshots: str) -> DataFrame:
    return read_newest_snapshot(spark, snapshots, MERGED_PROFILE)


def seeded_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                  bytes_per_trigger: int | None = None) -> DataFrame:
    return read_avro_stream(spark, folder, SEEDED_BOOKING, files_per_trigger, bytes_per_trigger)


def enriched_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                    bytes_per_trigger: int | None = None) -> DataFrame:
    return read_avro_stream(spark, folder, ENRICHED_BOOKING, files_per_trigger, bytes_per_trigger)


def start_booking_windows(spark: SparkSession, bookings: DataFrame, checkpoint: str, log: str,
                          size: str = "10 minutes", delay: str = "10 minutes",
                          available_now: bool = True) -> StreamingQuery:
    """Stay-class counts per hotel and window of booking time, kept while bookings stream in.

    Each micro-batch saves the windows it changed, a replayed one in place of
    its first try. Windows leave the state once ``delay`` behind the newest
    booking; later bookings for them are dropped.
    """
    counts = counts_by_booking_window(bookings, size, delay)
    return start(counts.writeStream.outputMode("update").foreachBatch(BatchLog(log)), checkpoint,
                 available_now=available_now)


def read_booking_windows(spark: SparkSession, log: str) -> DataFrame:
    """The newest counts of every hotel and window: the highest, as counts only grow."""
    keys = ["hotel_id", "window_start", "window_end"]
    return BatchLog(log).read(spark, BOOKING_WINDOW).groupBy(*keys).agg(*[F.max(c).alias(c) for c in COUNT_COLS])


class ArrivalProfileSink:
    """A ``foreachBatch`` function counting stay classes per hotel and window of processing time.

    All rows of a micro-batch carry the time it was first processed. That time
    is logged before anything else, so a replay counts into the same window and
    replaces what its first try counted. Nothing is kept in state: each
    micro-batch logs its own counts, and readers add them up.

    ``clock`` gives the time in seconds since 1970 for a micro-batch's id, by
    default that of the machine.
    """

    def __init__(self, root: str, size: str = "10 minutes", clock: Callable[[int], float] | None = None):
        self.times, self.counts = BatchLog(f"{root}/times", 1), BatchLog(f"{root}/counts")
        self.size = size
        self.clock = clock or (lambda batch_id: time.time())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = self.times.read(spark, ARRIVAL_TIME).where(F.col("batch_id") == batch_id).first()
        at = seen["seconds"] if seen else float(self.clock(batch_id))
        if not seen:
            self.times(spark.createDataFrame([(at,)], ARRIVAL_TIME), batch_id)
        counts = (with_stay(batch.where(F.col("hotel_id").isNotNull())).withColumn("arrived_at", F.lit(at).cast("timestamp"))
                  .groupBy("hotel_id", F.window("arrived_at", self.size).alias("w")).agg(*profile_aggs()))
        self.counts(counts.select("hotel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                  "durationSum", *COUNT_COLS), batch_id)


ARRIVAL_TIME = T.StructType([T.StructField("seconds", T.DoubleType())])


def start_arrival_windows(spark: SparkSession, bookings: DataFrame, checkpoint: str, root: str, size: str = "10 minutes",
                          clock: Callable[[int], float] | None = None, available_now: bool = True) -> StreamingQuery:
    """Stay profiles per hotel and window of processing time, kept while bookings stream in."""
    return start(bookings.writeStream.foreachBatch(ArrivalProfileSink(root, size, clock)), checkpoint,
                 available_now=available_now)


def read_arrival_windows(spark: SparkSession, root: str) -> DataFrame:
    """The stay profile of every hotel and window of processing time."""
    keys = ["hotel_id", "window_start", "window_end"]
    sums = [F.sum(c).alias(c) for c in ("durationSum", *COUNT_COLS)]
    profile = ArrivalProfileSink(root).counts.read(spark, ARRIVAL_WINDOW).groupBy(*keys).agg(*sums)
    return with_top_class(profile, COUNT_COLS, "most_popular_stay_cnt", "most_popular_stay_type")
