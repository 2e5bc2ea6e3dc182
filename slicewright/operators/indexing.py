"""Dense, gap-free row numbering in a total order, without one-task windows.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted, each partition is counted, the
partition offsets are summed over a table with one row per partition, and each
row's number is its partition's offset plus its position inside the partition.
The partitioned rows are checkpointed once, so counts and positions come from
the same materialized data even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_PID = "_sw_pid"
_POS = "_sw_pos"


def with_dense_index(
    df: DataFrame,
    order_cols: list,
    name: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must order rows totally (or order ties among identical rows
    only), so that the numbering is the same on every evaluation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    # One row per partition: its count and the rows in all earlier partitions.
    offsets = (
        ranged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("_sw_n"))
        .withColumn(
            "_sw_off",
            F.coalesce(
                F.sum("_sw_n").over(
                    Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(_PID, "_sw_off")
    )
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("_sw_off") + F.col(_POS)).cast("long"))
        .drop(_PID, _POS, "_sw_off")
    )


def with_running_offset(df: DataFrame, order_cols: list, weight_col: str, name: str = "offset",
                        partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight_col`` over all rows before this one in
    ``order_cols`` order (an exclusive prefix sum), computed per range partition
    plus partition offsets. ``order_cols`` must order rows totally."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    offsets = (
        ranged.groupBy(_PID)
        .agg(F.sum(weight_col).alias("_sw_w"))
        .withColumn(
            "_sw_off",
            F.coalesce(
                F.sum("_sw_w").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(_PID, "_sw_off")
    )
    within = Window.partitionBy(_PID).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("_sw_off") + F.coalesce(F.sum(weight_col).over(within), F.lit(0))).cast("long"))
        .drop(_PID, "_sw_off")
    )
