"""Catalog registration: a database and external tables over existing folders.

Dropping an external table removes only its catalog entry; the files stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def drop_table(spark: SparkSession, db: str, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")


def register_table(spark: SparkSession, db: str, name: str, path: str, fmt: str,
                   schema: T.StructType, options: dict[str, str] | None = None,
                   partition_by: list[str] | None = None, replace: bool = True) -> DataFrame:
    """Register ``path`` as the external table ``db.name`` and return the table.

    The schema is declared, not inferred; partition columns must be part of it.
    """
    create_database(spark, db)
    if replace:
        drop_table(spark, db, name)
    opts = ""
    if options:
        body = ", ".join(f"'{k}' '{v.replace(chr(92), chr(92) * 2)}'" for k, v in options.items())
        opts = f" OPTIONS ({body})"
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE `{db}`.`{name}` ({_columns_ddl(schema)}) USING {fmt}{opts}{parts} "
        f"LOCATION '{path}'"
    )
    if partition_by:
        try:
            spark.sql(f"MSCK REPAIR TABLE `{db}`.`{name}`")
        except AnalysisException:
            # Catalogs that do not track partitions discover them from the folder layout.
            pass
    return spark.table(f"`{db}`.`{name}`")


def save_bucketed(df: DataFrame, db: str, name: str, path: str, keys: list[str], buckets: int,
                  fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as an external table bucketed and sorted by ``keys`` and return it.

    A join on exactly ``keys`` then reads this side without a shuffle; only the
    other side is hashed into the same number of partitions. Rows are dealt out
    by ``keys`` before the write, so each bucket is one file. This matters for
    the static side of a stream-static join, which streaming (having no
    adaptive execution) would otherwise shuffle again in every micro-batch.
    """
    spark = df.sparkSession
    create_database(spark, db)
    drop_table(spark, db, name)
    (df.repartition(buckets, *keys).write.mode("overwrite").format(fmt).bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(f"`{db}`.`{name}`"))
    return spark.table(f"`{db}`.`{name}`")
