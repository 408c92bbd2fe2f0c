"""File sources and sinks: Avro, CSV and Parquet datasets.

Avro ships with Spark but is registered as an external module, so its short
name is not always resolvable; the file format class always is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Options of the hotel CSV files: comma-separated, no header, fields in double
# quotes, quotes and backslashes escaped with a backslash, null as an empty
# unquoted field. The reader marks such a field with a control character, so
# that quoted empty text stays text.
HOTEL_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": "\u0001",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None,
              reader_schema_json: str | None = None, base_path: str | None = None) -> DataFrame:
    """Read Avro files; ``schema`` narrows the read to the named columns (a projection),
    ``reader_schema_json`` applies an Avro reader schema."""
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    if reader_schema_json is not None:
        reader = reader.option("avroSchema", reader_schema_json)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: list[str] | None = None, dynamic_overwrite: bool = False) -> None:
    """Write Avro files, optionally laid out in ``key=value`` partition folders.

    ``dynamic_overwrite`` replaces only the partitions present in ``df``.
    """
    writer = df.write.format(AVRO).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def cluster_for_partitioned_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write, in balanced tasks.

    The rebalance hint shuffles by the partition columns, so each task writes
    into few folders, and lets adaptive execution split a large folder's rows
    (a busy month or day) over several tasks and merge small ones. Unlike
    range partitioning it needs no sampling pass over the input.
    """
    return df.hint("rebalance", *partition_by)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                      mode: str = "overwrite", dynamic_overwrite: bool = False) -> None:
    """Write ``df`` into one folder per value of the partition columns.

    A null value goes to the default partition folder.
    """
    writer = (cluster_for_partitioned_write(df, partition_by).write.format(fmt).mode(mode)
              .partitionBy(*partition_by))
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_hotels_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless, quoted, backslash-escaped hotel CSV with a declared schema."""
    return spark.read.options(**HOTEL_CSV_OPTIONS).schema(schema).csv(path)


def write_hotels_csv(df: DataFrame, path: str) -> None:
    """Write rows as headerless CSV that :func:`read_hotels_csv` reads back unchanged:
    every value quoted, quotes and backslashes escaped, nulls as empty unquoted fields.

    Spark's CSV writer quotes either no nulls or not all values, so the lines
    are put together here.
    """
    def cell(name: str) -> Column:
        escaped = F.regexp_replace(F.col(name).cast("string"), r'(["\\])', r"\\$1")
        return F.coalesce(F.concat(F.lit('"'), escaped, F.lit('"')), F.lit(""))

    df.select(F.concat_ws(",", *[cell(c) for c in df.columns]).alias("value")).write.mode("overwrite").text(path)
