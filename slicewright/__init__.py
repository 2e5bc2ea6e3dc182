"""slicewright: repeatable synthetic tables, format conversion and click-warehouse queries on Spark.

Every operator is a plain function over DataFrames or Columns. The work runs on
executors through the DataFrame and SQL APIs; nothing row-sized passes through
the Python driver.
"""

__version__ = "0.1.0"
