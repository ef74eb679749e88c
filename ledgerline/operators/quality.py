"""Data tests and audits that report failing rows or control totals.

Each check returns the offending values with their row counts, so an empty
result means the rule holds; every count is one aggregation over the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique(df: DataFrame, column: Column | str, table_name: str, column_name: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, as text, with their row counts."""
    value = (F.col(column) if isinstance(column, str) else column).cast("string")
    counted = (
        df.select(value.alias("value")).where(F.col("value").isNotNull())
        .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return counted.select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                          "value", "occurrences")


def check_not_null(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column and the table's row count, from one aggregation."""
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return totals.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(columns)}, {stack}) AS (column_name, null_rows)", "_rows AS rows"
    ).select("table_name", "column_name", F.col("null_rows").cast("bigint"), F.col("rows").cast("bigint"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str,
                       child_name: str, parent_name: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows holding each."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    counted = orphans.groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
    return counted.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                          F.col(column).cast("bigint").alias("value"), "child_rows")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str], table_name: str) -> DataFrame:
    """Non-NULL values outside the accepted list (exact match), with their row counts."""
    outside = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    counted = outside.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")


def check_condition(df: DataFrame, table_name: str, rules: Mapping[str, Column]) -> DataFrame:
    """Rows where each rule is false, and rows where it is unknown because of NULLs."""
    aggs = []
    for i, predicate in enumerate(rules.values()):
        aggs += [F.count_if(predicate == F.lit(False)).alias(f"v{i}"), F.count_if(predicate.isNull()).alias(f"u{i}")]
    totals = df.agg(*aggs)
    stack = ", ".join(f"'{text}', v{i}, u{i}" for i, text in enumerate(rules))
    return totals.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(rules)}, {stack}) AS (rule, violations, unknown)"
    )


def failing_count(name: str, failures: Column) -> Column:
    return F.struct(F.lit(name).alias("test_name"), failures.cast("bigint").alias("failures"))


def test_results(rows: Sequence[DataFrame]) -> DataFrame:
    """One row per test: its failure count and whether it passed."""
    results = union_all(rows)
    return results.withColumn("passed", F.col("failures") == 0)


def count_duplicate_keys(df: DataFrame, column: str, name: str) -> DataFrame:
    dupes = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def count_rows(df: DataFrame, predicate: Column, name: str) -> DataFrame:
    return df.agg(F.count_if(predicate).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def count_orphans(child: DataFrame, column: str, parent: DataFrame, field: str, name: str) -> DataFrame:
    keys = parent.select(F.col(field).alias(column))
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def reconcile_payments(orders: DataFrame, payments: DataFrame, sales: DataFrame, through=None) -> DataFrame:
    """First payments against gross revenue for the same real, sold orders up to ``through``."""
    scope = orders.where(F.col("status").isNotNull() & (F.col("status") != "Cancelled"))
    if through is not None:
        scope = scope.where(F.col("order_date") <= F.lit(through).cast("date"))
    keys = scope.select("order_id")
    paid = payments.join(keys, "order_id", "left_semi").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(33,2)").alias("payments_total")
    )
    sold = sales.join(keys, "order_id", "left_semi").agg(
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(33,2)").alias("gross_revenue")
    )
    both = paid.crossJoin(sold)
    difference = (F.col("payments_total") - F.col("gross_revenue")).cast("decimal(34,2)")
    return both.select("payments_total", "gross_revenue", difference.alias("difference"),
                       (difference == 0).alias("balanced"))


def unreconciled_orders(orders: DataFrame, payments: DataFrame, sales: DataFrame, through=None) -> DataFrame:
    """Real sold orders whose first payment is missing or differs from their lines' gross revenue."""
    scope = orders.where(F.col("status").isNotNull() & (F.col("status") != "Cancelled"))
    if through is not None:
        scope = scope.where(F.col("order_date") <= F.lit(through).cast("date"))
    per_order = sales.groupBy("order_id").agg(F.sum("gross_revenue").alias("_gross"))
    joined = (
        scope.join(payments.select("order_id", F.col("amount").alias("payment")), "order_id", "left")
        .join(per_order, "order_id", "left")
    )
    gross = F.coalesce(F.col("_gross"), F.lit(0)).cast("decimal(33,2)")
    out = joined.select(
        "order_id", "customer_id", "order_date", "status", "payment", gross.alias("gross_revenue"),
        (F.col("payment") - gross).cast("decimal(34,2)").alias("difference"),
    )
    return out.where(F.col("payment").isNull() | (F.col("payment") != F.col("gross_revenue")))


def checkpoint_totals(actuals: DataFrame, expected: Mapping[str, object] | None = None) -> DataFrame:
    """Actual measures (``measure``, ``actual``) beside expected figures; NULL where none is given."""
    spark = actuals.sparkSession
    rows = [(k, str(v)) for k, v in (expected or {}).items()]
    given = spark.createDataFrame(rows, "measure string, expected string").select(
        "measure", F.col("expected").cast("decimal(38,2)").alias("expected")
    )
    joined = actuals.join(given, "measure", "left")
    return joined.select(
        "measure", F.col("actual").cast("decimal(38,2)").alias("actual"), "expected",
        F.when(F.col("expected").isNotNull(), F.col("actual") == F.col("expected")).alias("matches"),
    )


def measures(df: DataFrame, named: Mapping[str, Column]) -> DataFrame:
    """Several named aggregates of one table, as (measure, actual) rows, from one pass."""
    totals = df.agg(*[expr.cast("decimal(38,2)").alias(f"m{i}") for i, expr in enumerate(named.values())])
    stack = ", ".join(f"'{name}', m{i}" for i, name in enumerate(named))
    return totals.selectExpr(f"stack({len(named)}, {stack}) AS (measure, actual)")


def dq_history(log: DataFrame) -> DataFrame:
    return log.select("run_date", "table_name", "rule", "rows_affected").orderBy("run_date", "table_name", "rule")


def dq_summary(log: DataFrame) -> DataFrame:
    summed = log.groupBy("table_name", "rule").agg(F.sum("rows_affected").cast("bigint").alias("rows_affected"))
    return summed.orderBy("table_name", "rule")


def dq_rule_anomalies(log: DataFrame, factor: float = 2.0) -> DataFrame:
    """Runs whose count jumps past ``factor`` times the previous run of the same rule."""
    w = Window.partitionBy("table_name", "rule").orderBy("run_date")
    with_prev = log.withColumn("previous_rows", F.lag("rows_affected").over(w))
    jumped = (F.col("rows_affected") > F.lit(factor) * F.col("previous_rows")) | (
        (F.col("previous_rows") == 0) & (F.col("rows_affected") > 0)
    )
    return with_prev.where(F.col("previous_rows").isNotNull() & jumped).select(
        "run_date", "table_name", "rule", F.col("previous_rows").cast("bigint"), F.col("rows_affected").cast("bigint")
    )
