"""A folder of input tables: one Parquet file (or folder) ``<name>.parquet`` per table.

Message feeds are message-record tables; they are read through
:class:`~innsight.sources.topics.Topic` so a job can be pointed at a Kafka
topic instead without changing its logic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from innsight.session import read_table
from innsight.sources.topics import Topic

HOTEL_TOPIC = "hotels"
WEATHER_TOPIC = "weather"
DAILY_WEATHER_TOPIC = "weather_daily"


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def bookings(self) -> DataFrame:
        return self.read("bookings")

    @property
    def hotels(self) -> DataFrame:
        return self.read("hotels")

    @property
    def weather(self) -> DataFrame:
        return self.read("weather")

    @property
    def tick_lines(self) -> DataFrame:
        return self.read("tick_lines")

    @property
    def hotel_topic(self) -> Topic:
        return Topic(HOTEL_TOPIC, path=self.folder, files="hotel_feed.parquet")

    @property
    def weather_topic(self) -> Topic:
        return Topic(WEATHER_TOPIC, path=self.folder, files="weather_feed.parquet")
