"""Idle days and check-ins per hotel, kept up to date while bookings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innsight.functions.dates import parse_utc_time
from innsight.operators.occupancy import counted_keys, stats_of_keys
from innsight.sources.batch_log import BatchLog
from innsight.streaming.runner import start

STAYS = T.StructType([T.StructField("hotel_id", T.LongType()), T.StructField("srch_ci", T.StringType()),
                      T.StructField("srch_co", T.StringType()), T.StructField("copies", T.LongType())])
STATS = T.StructType([T.StructField("hotel_id", T.LongType()), T.StructField("idle_days", T.LongType()),
                      T.StructField("checkin_count", T.LongType()), T.StructField("booked_until", T.TimestampType())])


class IdleDaysSink:
    """A ``foreachBatch`` function bringing the stats of the hotels in a micro-batch up to date.

    What is kept of the bookings are their dates, counted per hotel: one small
    row per hotel, check-in and check-out. A late booking may fall between two
    older stays, so a hotel with new bookings is worked out anew from these
    rows; all others stay as they are. A replayed micro-batch replaces its own
    dates and stats.
    """

    def __init__(self, root: str):
        self.stays, self.stats = BatchLog(f"{root}/stays"), BatchLog(f"{root}/stats")

    def __call__(self, bookings: DataFrame, batch_id: int) -> None:
        spark = bookings.sparkSession
        self.stays(counted_keys(bookings), batch_id)
        # A hotel counts as touched even if this micro-batch brought no readable dates for it.
        touched = (bookings.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id")
                   .agg(F.max(parse_utc_time("date_time")).alias("booked_until")))
        so_far = self.stays.read(spark, STAYS).where(F.col("batch_id") <= batch_id)
        counted = (so_far.join(touched.select("hotel_id"), "hotel_id", "left_semi")
                   .groupBy("hotel_id", "srch_ci", "srch_co").agg(F.sum("copies").alias("copies")))
        self.stats(stats_of_keys(counted).join(touched, "hotel_id").select(*STATS.fieldNames()), batch_id)

    def compact(self, spark: SparkSession) -> None:
        """Merge the small files that the micro-batches left."""
        self.stays.compact(spark, STAYS)
        self.stats.compact(spark, STATS)


def start_idle_days(spark: SparkSession, bookings: DataFrame, checkpoint: str, root: str,
                    available_now: bool = True) -> StreamingQuery:
    """Idle days and check-ins per hotel, after every micro-batch of a stream of bookings."""
    return start(bookings.writeStream.foreachBatch(IdleDaysSink(root)), checkpoint, available_now=available_now)


def read_idle_days_history(spark: SparkSession, root: str) -> DataFrame:
    """The stats of each hotel after every micro-batch that had bookings of it.

    ``booked_until`` is the time of its newest booking in that micro-batch, null if none is readable.
    """
    return IdleDaysSink(root).stats.read(spark, STATS)


def read_idle_days(spark: SparkSession, root: str) -> DataFrame:
    """The stats of each hotel as they are now."""
    newest = F.max_by(F.struct("idle_days", "checkin_count"), "batch_id").alias("newest")
    return read_idle_days_history(spark, root).groupBy("hotel_id").agg(newest).select("hotel_id", "newest.*")
