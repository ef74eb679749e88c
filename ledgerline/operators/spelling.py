"""The known value that an unknown spelling probably means."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import norm


def suggest_spellings(df: DataFrame, column: str, table: str, known: Mapping[str, str]) -> DataFrame:
    """``table_name, column_name, spelling, rows, suggestion, distance`` for each spelling that ``known`` lacks.

    ``distance`` counts the letters to insert, delete or replace for the nearest
    known spelling. If they are more than half of the text, nothing is suggested.
    Rows are counted first, so each spelling is compared once.
    """
    counted = df.groupBy(norm(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    unknown = counted.where(F.col("spelling").isNotNull() & ~F.col("spelling").isin(*known))
    nearest = F.array_min(F.array(*[
        F.struct(F.levenshtein("spelling", F.lit(form)).alias("distance"), F.lit(value).alias("value"))
        for form, value in known.items()]))
    likely = F.when(F.col("nearest.distance") * 2 <= F.length("spelling"), F.col("nearest.value"))
    return unknown.withColumn("nearest", nearest).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "spelling", "rows",
        likely.alias("suggestion"), F.col("nearest.distance").alias("distance"))
