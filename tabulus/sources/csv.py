"""Headed CSV folders: the plain-text exchange format for extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps are written with microseconds and no zone so a read with the
# declared schema returns exactly the written value.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of headed CSV parts, one per partition.

    NULL is written as an empty field and an empty string as ``""``; blanks
    around text are kept; there is no row index column.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampNTZFormat", _TS_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read a headed CSV folder with a declared schema; an empty field is NULL.

    ``multiline`` is needed only when text fields hold line breaks; it makes
    every file a single split, so it is off by default.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", _TS_FORMAT)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .csv(path)
    )
