"""Price-tick jobs over a folder of tables (batch) or a folder of deliveries (stream).

Batch jobs read the tick-line table whole; streaming jobs read deliveries that
land one after another in the same number of files each, so a delivery is one
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import ticks as ot
from innsight.plans.tables import Tables
from innsight.session import new_work_dir
from innsight.sources.batch_log import BatchLog
from innsight.streaming import ticks as stt
from innsight.streaming.runner import run_to_end


def parse_ticks(spark: SparkSession, folder: str, mode: str = ot.FAIL) -> DataFrame:
    """Tick lines parsed into time, symbol and value; the first malformed line stops the job."""
    return ot.parse_ticks(Tables(spark, folder).tick_lines, mode)


def parse_wellformed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Tick lines parsed into time, symbol and value; malformed lines are left out."""
    return parse_ticks(spark, folder, ot.DROP)


def tick_lines_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Malformed tick lines written to a quarantine folder."""
    out = out or new_work_dir(spark, "tick_rejects")
    ot.malformed_lines(Tables(spark, folder).tick_lines).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tick_late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed ticks the watermark drops as late, by the delivery rule."""
    return ot.late_ticks(ot.parse_ticks(Tables(spark, folder).tick_lines, ot.DROP))


def tick_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Opening, highest, lowest and closing prices per symbol and 10-second window."""
    return ot.price_bars(ot.parse_ticks(Tables(spark, folder).tick_lines, ot.DROP))


class TickRun:
    """One streaming run over a deliveries folder, with its checkpoints and outputs.

    Deliveries are Parquet files of lines, or plain text files with ``text``;
    each consists of ``files`` files. ``state_partitions`` is the number of
    partitions of the window state (None: the session's shuffle partitions).
    """

    def __init__(self, spark: SparkSession, deliveries: str, work: str | None = None, by: tuple[str, ...] = (),
                 text: bool = False, files: int = 1, state_partitions: int | None = None):
        self.spark = spark
        self.deliveries = deliveries
        self.work = (work or new_work_dir(spark, "ticks")).rstrip("/")
        self.by = by
        self.text = text
        self.files = files
        self.state_partitions = state_partitions

    def _lines(self) -> DataFrame:
        read = stt.read_tick_text_stream if self.text else stt.read_tick_deliveries
        return read(self.spark, self.deliveries, self.files)

    def _run_update(self) -> None:
        run_to_end(stt.start_changelog(self.spark, self._lines(), f"{self.work}/_checkpoints/update",
                                       f"{self.work}/changelog", by=self.by, state_partitions=self.state_partitions))

    def changelog(self) -> DataFrame:
        """Run update mode to the end of the deliveries; every emitted row."""
        self._run_update()
        return stt.read_changelog(self.spark, f"{self.work}/changelog", self.by)

    def sums(self) -> DataFrame:
        """Run update mode; each window's final value."""
        self._run_update()
        return stt.final_values(stt.read_changelog(self.spark, f"{self.work}/changelog", self.by,
                                                   with_batch_id=True), self.by)

    def compacted(self) -> DataFrame:
        """Run update mode, then merge the changelog's small files; every emitted row."""
        self._run_update()
        log = f"{self.work}/changelog"
        BatchLog(log).compact(self.spark, stt.changelog_schema(self.by))
        return stt.read_changelog(self.spark, log, self.by)

    def late(self) -> DataFrame:
        """The ticks that come too late for their window."""
        root = f"{self.work}/late"
        run_to_end(stt.start_late_ticks(self.spark, self._lines(), f"{self.work}/_checkpoints/late", root))
        return stt.read_late_ticks(self.spark, root)

    def append(self) -> DataFrame:
        """Run append mode; the windows emitted once the watermark passed them."""
        out = f"{self.work}/append"
        run_to_end(stt.start_append(self.spark, self._lines(), f"{self.work}/_checkpoints/append", out,
                                    state_partitions=self.state_partitions))
        return self.spark.read.schema(stt.WINDOW_SUMS).parquet(out)

    def complete(self) -> DataFrame:
        """Run complete mode; the newest full result."""
        snaps = f"{self.work}/complete"
        run_to_end(stt.start_complete(self.spark, self._lines(), f"{self.work}/_checkpoints/complete", snaps,
                                      state_partitions=self.state_partitions))
        return stt.read_complete(self.spark, snaps)
