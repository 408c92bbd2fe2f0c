"""The streaming stay-profile chain, end to end.

Stages, each reading what the one before wrote:

1. clean bookings: batch, Avro partitioned by check-in year and month;
2. daily weather: weather messages streamed into running means per cell and
   day, saved as snapshots and published as keyed messages;
3. hotel weather: hotel messages streamed and joined to the newest daily
   snapshot, appended as Avro;
4. enriched bookings: clean bookings streamed and joined to hotel weather;
5. stay baseline: enriched bookings streamed into per-hotel class counts,
   saved as snapshots;
6. seeded bookings: the current year's clean bookings streamed and joined to
   the newest baseline snapshot;
7. merged profile: seeded bookings streamed into baseline plus current
   counts, saved as snapshots.

Every folder and checkpoint lives under one working folder. The static side of
each stream-static join (daily weather, hotel weather, baseline) is saved once
as a table bucketed by the join keys, so micro-batches shuffle only new rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.operators.bookings import clean_bookings
from innsight.operators.occupancy import hotel_stats
from innsight.operators.stays import salted_baseline
from innsight.plans.occupancy import read_clean_bookings, write_clean_bookings
from innsight.plans.tables import DAILY_WEATHER_TOPIC, Tables
from innsight.schemas import ENRICHED_BOOKING, HOTEL_WEATHER, SEEDED_BOOKING
from innsight.session import new_work_dir
from innsight.sources.catalog import drop_table, save_bucketed
from innsight.sources.files import read_avro
from innsight.sources.topics import Topic, read_topic_stream
from innsight.streaming import stays as ss
from innsight.streaming import weather as sw
from innsight.streaming.runner import run_to_end, session_settings

CURRENT_YEAR = 2017
CATALOG_DB = "innsight"


@dataclass
class StayChain:
    """Paths and stages of one chain run under ``work``.

    ``files_per_trigger`` bounds the micro-batches of the file streams between
    stages (None: everything available in one micro-batch). ``bucket_static``
    saves the static side of each stream-static join as a bucketed table; turn
    it off when those sides are small enough to broadcast. ``stream_settings``
    apply while each stage's query starts (for example
    :data:`~innsight.streaming.runner.ROCKSDB_STATE`). ``salts`` is the number
    of keys that one hotel's bookings are dealt over when they meet the
    baseline. ``keep_snapshots`` bounds the snapshots kept of each aggregate
    (None: all).
    """

    spark: SparkSession
    folder: str
    work: str = ""
    files_per_trigger: int | None = None
    bytes_per_trigger: int | None = None
    year: int = CURRENT_YEAR
    hotel_source: Topic | None = None
    weather_source: Topic | None = None
    bucket_static: bool = True
    stream_settings: dict = field(default_factory=dict)
    salts: int = 16
    keep_snapshots: int | None = None
    done: set = field(default_factory=set)
    tables: list = field(default_factory=list)

    def __post_init__(self):
        self.work = (self.work or new_work_dir(self.spark, "stay_chain")).rstrip("/")
        t = Tables(self.spark, self.folder)
        self.hotel_source = self.hotel_source or t.hotel_topic
        self.weather_source = self.weather_source or t.weather_topic

    def _run(self, start_query) -> None:
        """Start one stage's query under the stream settings and run it to the end.

        Catalog entries of the static sides it was joined to are dropped then.
        """
        try:
            with session_settings(self.spark, self.stream_settings):
                query = start_query()
            run_to_end(query)
        finally:
            while self.tables:
                drop_table(self.spark, CATALOG_DB, self.tables.pop())

    def path(self, name: str) -> str:
        """A folder of this run."""
        return f"{self.work}/{name}"

    def static_side(self, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """``df`` saved once as a table bucketed by the join ``keys``, so the stream
        joined to it shuffles only its own new rows in each micro-batch."""
        if not self.bucket_static:
            return df
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"{name}_{re.sub(r'[^0-9A-Za-z]', '_', self.work.rsplit('/', 1)[-1])}"
        self.tables.append(table)
        return save_bucketed(df, CATALOG_DB, table, self.path(f"_static/{name}"), keys, buckets)

    def checkpoint(self, name: str) -> str:
        """The checkpoint folder of one stage's query."""
        return f"{self.work}/_checkpoints/{name}"

    @property
    def daily_topic(self) -> Topic:
        """Where the daily means are published."""
        return Topic(DAILY_WEATHER_TOPIC, path=self.path("weather_daily_topic"))

    def clean(self) -> DataFrame:
        """Clean bookings, written once as Avro partitioned by check-in year and month."""
        if "clean" not in self.done:
            b = Tables(self.spark, self.folder).bookings
            write_clean_bookings(clean_bookings(b, hotel_stats(b)), self.path("clean_bookings"))
            self.done.add("clean")
        return read_clean_bookings(self.spark, self.path("clean_bookings"))

    def daily_weather(self, publish: bool = True) -> DataFrame:
        """Daily means streamed from the weather topic, saved as snapshots (and published)."""
        if "daily" not in self.done:
            records = read_topic_stream(self.spark, self.weather_source, self.files_per_trigger)
            self._run(lambda: sw.start_daily_weather(self.spark, records, self.checkpoint("daily_weather"),
                                              self.path("daily_weather"),
                                              topic=self.daily_topic if publish else None,
                                              keep=self.keep_snapshots))
            self.done.add("daily")
        return sw.read_daily_weather(self.spark, self.path("daily_weather"))

    def hotel_weather(self) -> DataFrame:
        """Hotel messages streamed and joined to the newest daily snapshot, appended as Avro."""
        if "hotel_weather" not in self.done:
            daily = self.static_side(self.daily_weather(), "daily_weather", ["geoHash"])
            records = read_topic_stream(self.spark, self.hotel_source, self.files_per_trigger)
            self._run(lambda: sw.start_hotel_weather(self.spark, records, daily, self.checkpoint("hotel_weather"),
                                              self.path("hotel_weather")))
            self.done.add("hotel_weather")
        return read_avro(self.spark, self.path("hotel_weather"), schema=HOTEL_WEATHER)

    def enriched(self) -> DataFrame:
        """Clean bookings streamed and joined to hotel weather on hotel and check-in day."""
        if "enriched" not in self.done:
            self.clean()
            hw = self.static_side(self.hotel_weather(), "hotel_weather", ["idPk", "weatherDate"])
            clean = ss.clean_bookings_stream(self.spark, self.path("clean_bookings"),
                                             files_per_trigger=self.files_per_trigger,
                                             bytes_per_trigger=self.bytes_per_trigger)
            self._run(lambda: ss.start_enriched(self.spark, clean, hw, self.checkpoint("enriched"),
                                         self.path("enriched_bookings")))
            self.done.add("enriched")
        return read_avro(self.spark, self.path("enriched_bookings"), schema=ENRICHED_BOOKING)

    def baseline(self) -> DataFrame:
        """The stay baseline streamed over the enriched bookings, saved as snapshots."""
        if "baseline" not in self.done:
            self.enriched()
            stream = ss.enriched_stream(self.spark, self.path("enriched_bookings"), self.files_per_trigger,
                                        self.bytes_per_trigger)
            self._run(lambda: ss.start_baseline(self.spark, stream, self.checkpoint("baseline"),
                                         self.path("stay_baseline"), keep=self.keep_snapshots))
            self.done.add("baseline")
        return ss.read_baseline(self.spark, self.path("stay_baseline"))

    def seeded(self) -> DataFrame:
        """Current-year clean bookings streamed and joined to the newest baseline."""
        if "seeded" not in self.done:
            base = self.static_side(salted_baseline(self.baseline(), self.salts), "stay_baseline",
                                    ["group_hotel_id", "salt"])
            current = ss.clean_bookings_stream(self.spark, self.path("clean_bookings"), year=self.year,
                                               files_per_trigger=self.files_per_trigger,
                                               bytes_per_trigger=self.bytes_per_trigger)
            self._run(lambda: ss.start_seeded(self.spark, current, base, self.checkpoint("seeded"),
                                       self.path("seeded_bookings"), salts=self.salts))
            self.done.add("seeded")
        return read_avro(self.spark, self.path("seeded_bookings"), schema=SEEDED_BOOKING)

    def merged(self) -> DataFrame:
        """The merged profile streamed over the seeded bookings, saved as snapshots."""
        if "merged" not in self.done:
            self.seeded()
            stream = ss.seeded_stream(self.spark, self.path("seeded_bookings"), self.files_per_trigger,
                                      self.bytes_per_trigger)
            self._run(lambda: ss.start_merged(self.spark, stream, self.checkpoint("merged"),
                                       self.path("merged_profile"), keep=self.keep_snapshots))
            self.done.add("merged")
        return ss.read_merged(self.spark, self.path("merged_profile"))


def preview(profile: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` hotels by most popular count (descending), then hotel id, ranked."""
    order = [F.col("most_popular_stay_cnt_new").desc(), F.col("hotel_id").asc()]
    top = profile.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *profile.columns)
