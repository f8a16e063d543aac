"""CSV scan and sink with settings that survive a round trip.

Spark's CSV writer trims values and escapes quotes with a backslash by
default; both are switched off here so commas, quotes, outer spaces and
leading zeros come back unchanged. Nulls are written as empty fields and
empty strings as a quoted empty field, so the two stay apart.
"""

from __future__ import annotations

import csv
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_ROUND_TRIP = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


# Marker the reader gives to empty unquoted fields; a control character that
# landed text does not contain.
_READ_NULL = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder of ``df``'s rows."""
    df.write.mode("overwrite").options(**_ROUND_TRIP).csv(path)


def read_text_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = False
) -> DataFrame:
    """Read headed CSV files with every column as text, matched by header name.

    The header of the first file gives the columns; a file whose header
    differs fails the read rather than mixing up fields. ``columns`` are put
    first and are null where the header lacks them; other columns follow.
    ``multi_line`` reads quoted values that hold line breaks; such files
    cannot be split, so use it for small ones only.
    """
    # On read, an unquoted empty field is the null marker and a quoted empty
    # field ("") is the empty string; the two markers must differ, or Spark
    # turns both into null.
    reader = spark.read.options(**{k: v for k, v in _ROUND_TRIP.items() if k not in ("emptyValue", "nullValue")})
    reader = reader.option("nullValue", _READ_NULL).option("emptyValue", "").option("inferSchema", "false")
    reader = reader.option("multiLine", multi_line)
    found = reader.csv(path)
    rows = reader.option("enforceSchema", "false").schema(found.schema).csv(path) if found.columns else found
    if columns is None:
        return rows
    asked = [F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns]
    return rows.select(*asked, *(f"`{c}`" for c in rows.columns if c not in columns))


def read_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The distinct headers of the CSV files below ``path``, each with its files.

    One task a file reads the first line and little more. Names must not
    hold line breaks. Files without any line are left out.
    """
    # A session of its own, as its settings give every file one task and one row at a time.
    whole = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        whole.conf.set(f"spark.sql.files.{setting}", 2**40)
    whole.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)

    lines = whole.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    first = lines.mapInArrow(lambda batches: islice(batches, 1), lines.schema)
    files: dict[tuple[str, ...], list[str]] = {}
    for file, line in sorted(first.collect()):
        header = tuple(next(csv.reader([line.removeprefix("\ufeff")])))
        files.setdefault(header, []).append(file)
    return files


def read_mixed_csv(spark: SparkSession, path: str, columns: list[str], multi_line: bool = True) -> DataFrame:
    """Read headed CSV files whose columns differ in order or number, all as text.

    Files with the same header are read together under a schema of their own,
    so that values go by the name of their column and never by its place.
    ``columns`` come first, and are null where a file lacks them; the other
    columns of any file follow in the order of their names. Names are compared
    without regard to case; of a repeated name the first column counts.
    With ``multi_line``, quoted values may hold line breaks, and one task
    reads a file from beginning to end.
    """
    options = {k: v for k, v in _ROUND_TRIP.items() if k not in ("emptyValue", "nullValue")}
    reader = spark.read.options(**options, nullValue=_READ_NULL, emptyValue="", multiLine=str(multi_line))
    parts = [spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))]
    for header, files in read_headers(spark, path).items():
        lower = [name.lower() for name in header]
        # Places take the part of names while reading, as headers may repeat one.
        schema = StructType([StructField(f"_{i}", StringType()) for i in range(len(header))])
        first = {name: F.col(f"_{i}").alias(header[i]) for i, name in reversed(list(enumerate(lower)))}
        asked = [first.pop(c.lower()).alias(c) for c in columns if c.lower() in first]
        parts.append(reader.schema(schema).csv(files).select(*asked, *first.values()))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*columns, *(f"`{c}`" for c in sorted(rows.columns[len(columns) :])))
