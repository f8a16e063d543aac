"""The growing shipment registry: one partition for each load.

Batch jobs and streams append to the same table. Each load has a name that
no other one has (for a stream its query id and batch number), so a replayed
load replaces its own rows only and a new stream never those of an old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cargopulse.sources.tables import SCHEMAS

LOAD_COLUMN = "load_batch"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry table with the name of each row's load; empty and new if there is none yet."""
    schema = StructType([*SCHEMAS["registry"].fields, StructField(LOAD_COLUMN, StringType())])
    spark.createDataFrame([], schema).write.mode("append").partitionBy(LOAD_COLUMN).parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_to_registry(rows: DataFrame, path: str, load: str) -> None:
    """Write the rows of one load into its own partition, replacing only that."""
    write_load(rows, path, load, LOAD_COLUMN)


def write_load(rows: DataFrame, path: str, load: str, column: str) -> None:
    named = rows.withColumn(column, F.lit(load))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
