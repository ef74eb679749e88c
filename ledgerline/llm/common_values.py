"""Slices for values that are too common to meet in one task.

Sorting brings equal values together. One that fills a large part of a table
would fill a single task, so its rows are dealt into slices; all other values
stay whole and are settled where they are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one value that may always meet, and the most values that can be dealt into slices.
RUN_ROWS, COMMON_VALUES = 1000, 10_000


def with_slices(rows: DataFrame, value: str, dealt_by: Column, total: int, run_rows: int = RUN_ROWS) -> DataFrame:
    """``rows`` with ``slice``: 0, or a part of the rows of a common ``value`` chosen by ``dealt_by``.

    ``total`` is the number of rows. A value is common beyond ``run_rows`` rows and
    a ten-thousandth of the table, so their table is small enough to send to
    every task at any size of the input.
    """
    largest = max(run_rows, total // COMMON_VALUES)
    counts = rows.groupBy(value).agg(F.count("*").alias("n")).where(F.col("n") > largest)
    common = counts.select(value, F.ceil(F.col("n") / largest).alias("slices"))
    dealt = F.when(F.col("slices").isNotNull(), F.pmod(F.xxhash64(dealt_by), F.col("slices"))).otherwise(0)
    return rows.join(F.broadcast(common), value, "left").withColumn("slice", dealt.cast("int")).drop("slices")
