"""Price ticks: parsing text lines and summing prices per event-time window.

Lines arrive in deliveries (``arrival``). The watermark of a delivery is the
latest tick time seen in earlier deliveries minus the allowed delay; a tick is
late when its window ends at or before its delivery's watermark. The
streaming queries in :mod:`innsight.streaming.ticks` apply this rule as
Spark's watermark; the batch functions here state it over a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.sums import exact_sum
from innsight.functions.ticks import is_wellformed, tick_symbol, tick_time, tick_value

WINDOW = "10 seconds"
DELAY = "500 milliseconds"
FAIL, DROP = "fail", "drop"


def parse_ticks(lines: DataFrame, mode: str = FAIL, keep: tuple[str, ...] = ("arrival",)) -> DataFrame:
    """Lines parsed into ``time, symbol, value``.

    ``fail`` (the default) stops the job at the first malformed line; ``drop``
    leaves malformed lines out.
    """
    if mode not in (FAIL, DROP):
        raise ValueError(f"mode must be {FAIL!r} or {DROP!r}, not {mode!r}")
    ok = is_wellformed("line")
    if mode == FAIL:
        checked = lines.where(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed tick line: "), F.coalesce(F.col("line"), F.lit("null"))))))
    else:
        checked = lines.where(ok)
    return checked.select(*keep, tick_time("line").alias("time"), tick_symbol("line").alias("symbol"),
                          tick_value("line").alias("value"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged."""
    return lines.where(~is_wellformed("line")).select("arrival", "line")


def window_sums(ticks: DataFrame, size: str = WINDOW, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum of values per ``by`` columns and tumbling event-time window."""
    agg = ticks.groupBy(*by, F.window("time", size).alias("w")).agg(exact_sum("value").alias("sum"))
    return agg.select(*by, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sum")


def arrival_watermarks(ticks: DataFrame, delay: str = DELAY) -> DataFrame:
    """Per arrival: the watermark in force while it is processed (null for the first).

    One row per delivery is aggregated before the ordered window, so the
    window runs over deliveries, not ticks.
    """
    per_arrival = ticks.groupBy("arrival").agg(F.max("time").alias("latest"))
    before = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    return per_arrival.select("arrival", (F.max("latest").over(before) - F.expr(f"INTERVAL {delay}"))
                              .alias("watermark"))


def with_lateness(ticks: DataFrame, size: str = WINDOW, delay: str = DELAY) -> DataFrame:
    """Adds ``window_start``, ``window_end`` and ``late`` to every tick."""
    wm = arrival_watermarks(ticks, delay)
    w = F.window("time", size)
    return (ticks.join(wm, "arrival", "left")
            .withColumn("window_start", w.start).withColumn("window_end", w.end)
            .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))))


def late_ticks(ticks: DataFrame, size: str = WINDOW, delay: str = DELAY) -> DataFrame:
    """Ticks dropped as late: ``arrival, time, symbol, value, window_start``."""
    return (with_lateness(ticks, size, delay).where("late")
            .select("arrival", "time", "symbol", "value", "window_start"))


def price_bars(ticks: DataFrame, size: str = WINDOW) -> DataFrame:
    """Opening, highest, lowest and closing price and number of ticks per symbol and window,
    with the close of the symbol's window before (null for its first).

    Of several ticks at the first time the lowest price opens, of several at the last the highest closes.
    """
    at = F.struct("time", "value")
    bars = ticks.groupBy("symbol", F.window("time", size).alias("w")).agg(
        F.min(at)["value"].alias("open"), F.max("value").alias("high"), F.min("value").alias("low"),
        F.max(at)["value"].alias("close"), F.count(F.lit(1)).alias("ticks"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("w.start"))
    return bars.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "open", "high", "low", "close", "ticks", before.alias("previous_close"))
