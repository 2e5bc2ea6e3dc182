"""Hour-partitioned datasets: ``<root>/datehour=yyyyMMddHH/`` folders.

Reading a range of hours is a filter on the partition column, so Spark lists
and opens only the matching folders (partition pruning) and the hour stays a
text column, as written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sinks import nothing_there

HOUR = "datehour"


def read_hours(spark: SparkSession, root: str, schema: T.StructType, first_hour: str | None = None,
               last_hour: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of the hour folders from ``first_hour`` to ``last_hour`` (both
    included, either open); ``schema`` must include ``datehour`` as text."""
    df = spark.read.schema(schema).format(fmt).load(root)
    if first_hour is not None:
        df = df.where(F.col(HOUR) >= first_hour)
    if last_hour is not None:
        df = df.where(F.col(HOUR) <= last_hour)
    return df.select(*[f.name for f in schema.fields])


def read_hour_list(spark: SparkSession, root: str, schema: T.StructType, hours: list[str],
                   fmt: str = "parquet") -> DataFrame:
    """Rows of exactly the named hour folders. Only those folders are listed
    (a path pattern under ``root``), so the cost does not grow with the number
    of folders already in the dataset. Hours without a folder are skipped."""
    if not hours:
        return spark.createDataFrame([], schema)
    pattern = f"{root.rstrip('/')}/{HOUR}={{{','.join(sorted(set(hours)))}}}"
    try:
        df = spark.read.schema(schema).option("basePath", root).format(fmt).load(pattern)
    except AnalysisException as error:
        if nothing_there(error):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in schema.fields])
