"""The booking ledger: every booking once, from deliveries that overlap.

The ledger is a Parquet table with a folder per check-in year and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from innsight.functions.dates import parse_day
from innsight.schemas import BOOKING
from innsight.session import new_work_dir
from innsight.sources.files import write_partitioned

MONTH = ["date_year", "date_month"]
LEDGER = T.StructType(BOOKING.fields + [T.StructField(c, T.IntegerType()) for c in MONTH])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All bookings in the ledger; no rows before the first delivery."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _months_of(rows: DataFrame) -> list[int]:
    """The check-in months of ``rows`` as numbers, of which a calendar has few; no month is -1."""
    return [r[0] for r in rows.select(_month_number()).distinct().collect()]


def _month_number() -> Column:
    return F.coalesce(F.col("date_year") * 12 + F.col("date_month"), F.lit(-1))


def load_delivery(spark: SparkSession, bookings: DataFrame, path: str) -> int:
    """Add the bookings that the ledger at ``path`` does not hold yet; returns how many months were written.

    Rows with the same id are copies of one booking. Bookings without readable
    check-in have a null year and month. Only months with new bookings are
    written again; they are saved whole under the working folder first, from where
    they can be restored if the write is cut short. One delivery is loaded at a time.
    """
    day, work = parse_day("srch_ci"), new_work_dir(spark, "ledger")
    delivered = bookings.select(*BOOKING.fieldNames()).withColumns({"date_year": F.year(day), "date_month": F.month(day)})
    held = read_ledger(spark, path)
    known = held.where(_month_number().isin(_months_of(delivered))).select("id")
    delivered.join(known, "id", "left_anti").dropDuplicates(["id"]).select(*LEDGER.fieldNames()).write.parquet(f"{work}/new")
    new = spark.read.schema(LEDGER).parquet(f"{work}/new")
    months = _months_of(new)
    if months:
        held.where(_month_number().isin(months)).unionByName(new).write.parquet(f"{work}/months")
        write_partitioned(spark.read.schema(LEDGER).parquet(f"{work}/months"), path, MONTH, dynamic_overwrite=True)
    return len(months)
