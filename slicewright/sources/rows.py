"""Small literal tables: lookup rows and fixtures built on the driver.

Only for data that is small by nature (a handful of rows or a lookup list);
anything that grows with the data is built with ``spark.range`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def rows_inferred(spark: SparkSession, rows: list, names: list[str]) -> DataFrame:
    """Rows with column names, types inferred from the values."""
    return spark.createDataFrame(rows, names)


def rows_with_schema(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """Rows under an explicit schema; a null in a non-nullable field or a value
    of the wrong type raises."""
    return spark.createDataFrame(rows, schema, verifySchema=True)
